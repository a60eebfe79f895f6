-- Latest version of each booking, with whether any version was cancelled.
SELECT l.*, h.ever_cancelled FROM (
    SELECT conv_id, visit_id, ctr_id, service, status, booked_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY updated_at DESC) AS rn FROM conversions
    ) WHERE rn = 1
) AS l
JOIN (SELECT conv_id, bool_or(status = 'cancelled') AS ever_cancelled FROM conversions GROUP BY conv_id) AS h
USING (conv_id)
