WITH twinned AS (
    SELECT *, ends_with(source_table, '_new') AS in_shadow,
        if(op = 'DELETE', NULL, row_values) AS state
    FROM change
    QUALIFY count(DISTINCT in_shadow) OVER (PARTITION BY db, tb, dt) = 2
),
pair AS (
    SELECT db, tb, dt, pk,
        last(state ORDER BY event_order) FILTER (NOT in_shadow) AS original,
        last(state ORDER BY event_order) FILTER (in_shadow) AS shadow,
        max(ts) FILTER (NOT in_shadow) AS original_ts,
        max(ts) FILTER (in_shadow) AS shadow_ts
    FROM twinned
    GROUP BY db, tb, dt, pk
)
SELECT db, tb, dt, pk,
    CASE WHEN shadow IS NULL THEN 'only_original' WHEN original IS NULL THEN 'only_shadow'
        WHEN original = shadow THEN 'equal' ELSE 'differs'
    END AS verdict,
    original_ts, shadow_ts
FROM pair
WHERE original IS NOT NULL OR shadow IS NOT NULL
