SELECT DISTINCT entry_id,
       CASE
           WHEN kind NOT IN ('talk', 'extra') THEN 'accepted'
           WHEN length(rtrim(description, ' ')) > CASE kind WHEN 'talk' THEN 100 ELSE 30 END
             OR length(rtrim(social_flag, ' ')) > 2
             OR length(rtrim(break_flag, ' ')) > 2 THEN 'too_long'
           WHEN session_id IS NULL OR description IS NULL THEN 'missing'
           WHEN session_id NOT IN (SELECT session_id FROM sessions) THEN 'orphan'
           ELSE 'accepted'
       END AS outcome
FROM agenda
