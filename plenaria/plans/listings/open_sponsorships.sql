SELECT conference_id, sponsor, cost, end_date
FROM conferences
WHERE sponsor <> funder AND (end_date >= DATE '2024-01-01' OR cost >= 20000)
