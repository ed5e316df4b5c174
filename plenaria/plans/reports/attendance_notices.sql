SELECT conference_id,
       'Il numero totale di partecipanti registrati alla conferenza ' || conference_id || ' è: '
           || count(DISTINCT participant_id) AS message
FROM conferences LEFT JOIN sessions USING (conference_id) LEFT JOIN admissions USING (session_id)
GROUP BY conference_id
