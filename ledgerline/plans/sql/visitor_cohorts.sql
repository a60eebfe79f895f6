-- Monthly retention of registered visitors by month of first counted visit.
WITH vm AS (
    SELECT DISTINCT visitor_id, year(date) * 12 + month(date) - 1 AS mi
    FROM counted_visits WHERE visitor_id IS NOT NULL
),
c AS (SELECT visitor_id, min(mi) AS cohort FROM vm GROUP BY visitor_id),
a AS (SELECT c.cohort, vm.mi - c.cohort AS months_since, count(*) AS active FROM vm JOIN c USING (visitor_id) GROUP BY ALL),
s AS (SELECT cohort, active AS cohort_size FROM a WHERE months_since = 0)
SELECT CAST(a.cohort // 12 AS INTEGER) AS cohort_year, CAST(a.cohort % 12 + 1 AS INTEGER) AS cohort_month,
    CAST(a.months_since AS INTEGER) AS months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
    CAST(a.active AS BIGINT) AS active
FROM a JOIN s USING (cohort)
