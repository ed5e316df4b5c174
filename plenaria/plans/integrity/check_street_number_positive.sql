SELECT venue_id, street_number FROM venues WHERE street_number <= 0
