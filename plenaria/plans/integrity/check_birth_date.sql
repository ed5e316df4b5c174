SELECT coordinator_id, birth_date FROM coordinators WHERE birth_date > DATE '2024-01-01'
