SELECT conference_id, street, street_number, city FROM conferences LEFT JOIN venues USING (venue_id)
