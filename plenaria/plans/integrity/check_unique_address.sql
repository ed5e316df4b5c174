SELECT a.venue_id, min(b.venue_id) AS first_venue_id, count(*) AS n_venues
FROM venues a JOIN venues b USING (street, street_number, city)
GROUP BY a.venue_id
HAVING count(*) > 1
