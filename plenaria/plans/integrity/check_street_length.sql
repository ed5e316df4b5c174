SELECT venue_id, street FROM venues WHERE length(street) > 30
