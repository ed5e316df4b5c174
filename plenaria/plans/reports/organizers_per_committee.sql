SELECT committee_id,
       count(organizer_id) AS n_organizers,
       'Il comitato con codice ' || committee_id || ' ha ' || count(organizer_id) || ' organizzatore/i.' AS message
FROM committees LEFT JOIN organizers USING (committee_id)
GROUP BY committee_id
