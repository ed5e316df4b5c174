SELECT funder, budget, CAST(coalesce(sum(cost), 0) AS BIGINT) AS spent, count(conference_id) AS n_conferences
FROM funders LEFT JOIN conferences USING (funder)
GROUP BY funder, budget
HAVING spent > budget
