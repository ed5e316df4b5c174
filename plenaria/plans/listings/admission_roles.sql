SELECT DISTINCT seq,
       lower(participant_flag) IN ('s', 'si', 'sì') AS is_active,
       lower(keynote_flag) IN ('s', 'si', 'sì') AS is_keynote
FROM admissions
