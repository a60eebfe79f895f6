-- Daily fact rows of 2025-09-15.
SELECT * FROM daily_fact WHERE date = DATE '2025-09-15'
