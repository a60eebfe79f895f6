-- Per-centre values on 2025-09-15, highest revenue first.
SELECT ctr_id, centre, walk_ins, sa, fl, ff, fh, l1, total_rev
FROM day_slice ORDER BY total_rev DESC, ctr_id
