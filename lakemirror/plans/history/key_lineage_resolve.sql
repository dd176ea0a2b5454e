WITH RECURSIVE key_change AS (
    SELECT msg_partition, msg_offset, pos, db, tb, dt, old_image[key_column] AS old_pk,
        pk AS new_pk, event_order
    FROM change
    WHERE op = 'UPDATE' AND old_image[key_column] <> pk
),
link AS (
    SELECT a.event_order, a.new_pk, min(b.event_order) AS successor
    FROM key_change a
    LEFT JOIN key_change b ON a.db = b.db AND a.tb = b.tb AND a.dt IS NOT DISTINCT FROM b.dt
        AND a.new_pk = b.old_pk AND a.event_order < b.event_order
    GROUP BY a.event_order, a.new_pk
),
chain AS (
    SELECT event_order, new_pk AS final_pk, 1::BIGINT AS hops FROM link WHERE successor IS NULL
    UNION ALL
    SELECT link.event_order, final_pk, hops + 1
    FROM link JOIN chain ON successor = chain.event_order
)
SELECT * EXCLUDE (event_order) FROM key_change JOIN chain USING (event_order)
