SELECT participant_id, last_name, email FROM participants ANTI JOIN admissions USING (participant_id)
