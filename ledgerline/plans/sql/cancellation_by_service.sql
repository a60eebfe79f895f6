-- Cancellations per service and fiscal year of booking.
WITH c AS (
    SELECT *, CAST(CASE WHEN month(booked_at) >= 4 THEN year(booked_at) ELSE year(booked_at) - 1 END AS INTEGER) AS fiscal_year
    FROM current_bookings
    WHERE service IN (SELECT service FROM services)
)
SELECT fiscal_year, service, CAST(count(*) AS BIGINT) AS bookings,
    CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE ever_cancelled) AS BIGINT) AS ever_cancelled,
    CAST(count(*) FILTER (WHERE status = 'booked' AND ever_cancelled) AS BIGINT) AS reinstated,
    CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / nullif(count(*), 0) AS cancel_rate
FROM c WHERE fiscal_year IN (2024, 2025)
GROUP BY fiscal_year, service
