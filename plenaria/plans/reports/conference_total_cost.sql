WITH extras AS (
    SELECT DISTINCT entry_id, conference_id, cost FROM agenda JOIN sessions USING (session_id) WHERE kind = 'extra'
)
SELECT conference_id,
       CAST(coalesce(c.cost, 0) + coalesce(sum(e.cost), 0) AS BIGINT) AS total_cost,
       CAST(coalesce(sum(CAST(c.cost AS BIGINT) + e.cost), 0) AS BIGINT) AS total_cost_literal
FROM conferences c LEFT JOIN extras e USING (conference_id)
GROUP BY conference_id, c.cost
