-- Every working day paired with every centre.
SELECT w.date, c.ctr_id, c.centre, c.state, c.area
FROM workday_calendar AS w, centres AS c
