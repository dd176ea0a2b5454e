WITH deciding AS (
    SELECT *
    FROM (
        SELECT db, tb, dt, pk, op, event_order, row_text FROM change
        UNION ALL
        SELECT db, tb, dt, old_image[key_column], 'DELETE', event_order, NULL FROM change
        WHERE op = 'UPDATE' AND old_image[key_column] <> pk
    )
    QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
)
SELECT c.db, c.tb, c.dt, pk, row_text
FROM deciding c
ANTI JOIN (SELECT * FROM envelope WHERE op = 'TRUNCATE' AND ts IS NOT NULL) t
    ON c.db = t.db AND c.tb = t.tb AND c.dt IS NOT DISTINCT FROM t.dt
    AND event_order < message_order
WHERE c.op <> 'DELETE'
