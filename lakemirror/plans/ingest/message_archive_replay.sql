SELECT arrival_date, db, tb, op, count(*) AS changes, min(ts) AS first_ts, max(ts) AS last_ts
FROM change
GROUP BY arrival_date, db, tb, op
