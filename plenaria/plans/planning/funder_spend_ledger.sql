WITH entries AS (
    SELECT conference_id, sum(cost) FILTER (kind = 'talk') AS talks, sum(cost) FILTER (kind = 'extra') AS extras
    FROM (SELECT DISTINCT * FROM agenda) JOIN sessions USING (session_id)
    GROUP BY conference_id
),
yearly AS (
    SELECT funder, CAST(year(start_date) AS INTEGER) AS start_year,
           CAST(coalesce(sum(cost), 0) AS BIGINT) AS base_cost,
           CAST(coalesce(sum(talks), 0) AS BIGINT) AS talk_cost,
           CAST(coalesce(sum(extras), 0) AS BIGINT) AS extra_cost
    FROM conferences LEFT JOIN entries USING (conference_id)
    WHERE funder IS NOT NULL AND start_date IS NOT NULL
    GROUP BY funder, start_year
),
ledger AS (
    SELECT *, CAST(sum(base_cost + talk_cost + extra_cost) OVER so_far AS BIGINT) AS spent_to_date
    FROM yearly
    WINDOW so_far AS (PARTITION BY funder ORDER BY start_year)
)
SELECT ledger.*, budget - spent_to_date AS budget_left FROM ledger LEFT JOIN funders USING (funder)
