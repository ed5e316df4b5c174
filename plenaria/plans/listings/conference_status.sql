SELECT conference_id,
       CASE
           WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN 'undated'
           WHEN end_date < DATE '2024-01-01' THEN 'past'
           WHEN start_date > DATE '2024-01-01' THEN 'upcoming'
           ELSE 'running'
       END AS status
FROM conferences
