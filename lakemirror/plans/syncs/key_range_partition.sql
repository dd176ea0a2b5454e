SELECT db, tb, dt, pk,
    if(regexp_full_match(pk, '-?[0-9]+'), dt || '-' || (TRY_CAST(pk AS BIGINT) // 2000000), NULL)
        AS range_dt,
    row_text
FROM live_row
WHERE key_ranges AND dt IS NOT NULL
