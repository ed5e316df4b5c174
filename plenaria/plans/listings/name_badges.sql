SELECT participant_id AS badge_id, first_name, last_name, institution, 'participant' AS role FROM participants
