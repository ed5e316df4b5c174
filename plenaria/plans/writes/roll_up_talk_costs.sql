WITH talks AS (
    SELECT DISTINCT entry_id, conference_id, coalesce(cost, 0) AS fee
    FROM agenda JOIN sessions USING (session_id)
    WHERE kind = 'talk'
)
SELECT conference_id, count(entry_id) AS n_talks,
       CAST(coalesce(sum(fee), 0) AS BIGINT) AS talk_cost,
       CAST(cost + coalesce(sum(fee), 0) AS BIGINT) AS new_cost
FROM conferences LEFT JOIN talks USING (conference_id)
GROUP BY conference_id, cost
