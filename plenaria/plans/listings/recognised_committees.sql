SELECT * FROM committees WHERE committee_type IN ('sc', 'lo')
