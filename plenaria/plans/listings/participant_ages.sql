SELECT participant_id, CAST(extract(year FROM age(DATE '2024-01-01', birth_date)) AS INTEGER) AS age
FROM participants
