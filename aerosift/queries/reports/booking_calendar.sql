WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(booking_date)), 1, 1),
                                  make_date(year(max(booking_date)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM clean_bookings
)
SELECT calendar_date, year(calendar_date)::INTEGER AS calendar_year,
       quarter(calendar_date)::INTEGER AS quarter_no, 'Qtr ' || quarter_no AS quarter_label,
       month(calendar_date)::INTEGER AS month_no, monthname(calendar_date) AS month_name,
       day(calendar_date)::INTEGER AS day_of_month
FROM days
