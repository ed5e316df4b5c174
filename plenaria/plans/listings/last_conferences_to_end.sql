SELECT conference_id, end_date
FROM conferences
WHERE end_date IS NOT NULL
ORDER BY end_date DESC, conference_id
LIMIT 1
