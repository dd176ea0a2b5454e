SELECT db, tb, CAST(row_number() OVER ranking AS INTEGER) AS place, dt, pk, count(*) AS changes,
    count(*) / sum(count(*)) OVER (PARTITION BY db, tb) AS share
FROM change
GROUP BY db, tb, dt, pk
WINDOW ranking AS (PARTITION BY db, tb ORDER BY count(*) DESC, dt NULLS FIRST, pk)
QUALIFY place <= 10
