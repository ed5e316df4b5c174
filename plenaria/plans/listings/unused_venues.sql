SELECT venue_id, city
FROM venues
ANTI JOIN conferences USING (venue_id)
ANTI JOIN (SELECT * FROM conference_links WHERE kind = 'hosting') USING (venue_id)
