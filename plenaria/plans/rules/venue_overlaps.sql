SELECT a.venue_id, a.conference_id AS conference_a, b.conference_id AS conference_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM conferences a JOIN conferences b USING (venue_id)
WHERE a.conference_id < b.conference_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
