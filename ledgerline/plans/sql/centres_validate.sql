-- Centres with missing or suspect attributes.
WITH n AS (
    SELECT *, lower(regexp_replace(regexp_replace(centre, '^\s+', ''), '\s+$', '')) AS norm FROM centres
),
s AS (SELECT norm, count(DISTINCT ctr_id) AS ids FROM n GROUP BY norm),
i AS (
    SELECT n.ctr_id, n.centre, list_sort(list_filter([
        CASE WHEN n.area IS NULL THEN 'null_area' END,
        CASE WHEN n.area = 0 THEN 'zero_area' END,
        CASE WHEN n.state IS NULL THEN 'null_state' END,
        CASE WHEN regexp_matches(n.centre, '^\s|\s$') THEN 'untrimmed_name' END,
        CASE WHEN s.ids > 1 THEN 'shared_name' END], lambda x: x IS NOT NULL)) AS issues
    FROM n JOIN s USING (norm)
)
SELECT ctr_id, centre, issues FROM i WHERE len(issues) > 0
