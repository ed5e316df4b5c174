SELECT conference_id, CAST(end_date - start_date + 1 AS INTEGER) AS n_days, cost / n_days AS cost_per_day
FROM conferences
WHERE start_date <= end_date
