SELECT participant_id, institution FROM participants WHERE email IS NULL AND institution IS NOT NULL
