WITH deciding AS (
    SELECT * FROM (SELECT * FROM order_change UNION ALL SELECT * FROM member_change)
    QUALIFY row_number() OVER (PARTITION BY db, dt, pk ORDER BY event_order DESC) = 1
)
SELECT db, tb, dt, pk, row_text FROM stored_row s
ANTI JOIN deciding d ON s.db = d.db AND s.dt IS NOT DISTINCT FROM d.dt AND s.pk = d.pk
UNION ALL
SELECT db, tb, dt, pk, row_text FROM deciding WHERE op <> 'DELETE'
