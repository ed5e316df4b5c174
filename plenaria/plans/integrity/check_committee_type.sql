SELECT committee_id, committee_type FROM committees WHERE committee_type NOT IN ('sc', 'lo')
