SELECT DISTINCT * FROM (
    SELECT 'venues', venue_id, 'street_length' FROM venues WHERE length(street) > 30
    UNION ALL SELECT 'venues', venue_id, 'street_number_positive' FROM venues WHERE street_number <= 0
    UNION ALL SELECT 'venues', venue_id, 'street_number_range' FROM venues
        WHERE street_number NOT BETWEEN 1 AND 999
    UNION ALL SELECT 'conferences', conference_id, 'cost_non_negative' FROM conferences WHERE cost < 0
    UNION ALL SELECT 'coordinators', coordinator_id, 'birth_date' FROM coordinators
        WHERE birth_date > DATE '2024-01-01'
    UNION ALL SELECT 'committees', committee_id, 'committee_type' FROM committees
        WHERE committee_type NOT IN ('sc', 'lo')
) AS faults (table_name, row_id, rule_name)
