SELECT venue_id, street_number FROM venues WHERE street_number NOT BETWEEN 1 AND 999
