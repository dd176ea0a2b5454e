SELECT regexp_replace(db, '_[0-9]+$', '') AS logical_db, tb,
    regexp_extract(db, '_([0-9]+)$', 1) AS db_shard, dt, pk, row_text
FROM live_row
WHERE regexp_matches(db, '_[0-9]+$')
