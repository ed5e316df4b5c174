SELECT conference_id, cost FROM conferences WHERE cost < 0
