SELECT DISTINCT entry_id, CAST(length(description) AS INTEGER) AS n_chars FROM agenda WHERE kind = 'talk'
