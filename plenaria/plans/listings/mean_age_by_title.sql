SELECT title, avg(extract(year FROM age(DATE '2024-01-01', birth_date))) AS mean_age
FROM participants
WHERE title IS NOT NULL AND birth_date IS NOT NULL
GROUP BY title
