WITH bookings AS (
    SELECT conference_id, admitted_at, max(admitted_at) OVER (PARTITION BY conference_id ORDER BY seq) AS newest
    FROM (SELECT DISTINCT * FROM admissions) JOIN sessions USING (session_id)
    WHERE admitted_at IS NOT NULL AND conference_id IS NOT NULL
)
SELECT conference_id, CAST(admitted_at AS DATE) AS booked_on, count(*) AS n_bookings,
       count(*) FILTER (admitted_at < newest - INTERVAL 24 HOURS) AS n_late
FROM bookings
GROUP BY conference_id, booked_on
