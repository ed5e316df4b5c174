SELECT venue_id, CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost
FROM venues LEFT JOIN conferences USING (venue_id)
GROUP BY venue_id
