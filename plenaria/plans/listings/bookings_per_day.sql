SELECT booked_on, CAST(DATE '2024-01-01' - booked_on AS INTEGER) AS days_ago, count(DISTINCT seq) AS n_bookings
FROM (SELECT seq, CAST(admitted_at AS DATE) AS booked_on FROM admissions WHERE admitted_at IS NOT NULL)
GROUP BY booked_on
