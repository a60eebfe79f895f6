-- Daily fact rows from 2025-09-01 through 2025-09-15.
SELECT * FROM daily_fact WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-09-15'
