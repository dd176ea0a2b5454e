WITH since_restart AS (
    SELECT * FROM change
    QUALIFY count(*) FILTER (op <> 'UPDATE') OVER (
        PARTITION BY db, tb, dt, pk ORDER BY event_order DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0 AND op <> 'DELETE'
),
cell AS (
    SELECT db, tb, dt, pk, name, last(text ORDER BY event_order) AS text
    FROM (
        SELECT *, unnest(map_keys(image)) AS name, unnest(map_values(image)) AS text
        FROM since_restart
    )
    GROUP BY db, tb, dt, pk, name
)
SELECT db, tb, dt, pk, string_agg(name || '=' || text, '|' ORDER BY name) AS row_text
FROM cell
GROUP BY db, tb, dt, pk
