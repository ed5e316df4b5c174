WITH talks AS (
    SELECT DISTINCT entry_id, conference_id, coalesce(cost, 0) AS fee
    FROM agenda JOIN sessions USING (session_id)
    WHERE kind = 'talk'
),
watched AS (
    SELECT funder, budget - coalesce(sum(cost), 0) AS headroom
    FROM funders LEFT JOIN conferences USING (funder)
    GROUP BY funder, budget
    HAVING headroom >= 0
),
running AS (
    SELECT funder, entry_id, conference_id,
           CAST(sum(fee) OVER (PARTITION BY funder ORDER BY entry_id) - headroom AS BIGINT) AS excess
    FROM talks JOIN conferences USING (conference_id) JOIN watched USING (funder)
)
SELECT * FROM running WHERE excess > 0 QUALIFY entry_id = min(entry_id) OVER (PARTITION BY funder)
