WITH closed AS (
    SELECT pk FROM member_change WHERE dt IS NULL
    GROUP BY pk HAVING last(op ORDER BY event_order) = 'DELETE'
),
held AS (
    SELECT 'table' AS store, db, tb, member_no FROM row_beside_stored_orders
    UNION ALL
    SELECT 'quarantine', db, tb, image['member_no'] FROM row_image WHERE pk IS NULL
)
SELECT store, db, tb, count(pk) AS rows_erased, count(*) - count(pk) AS rows_left
FROM held LEFT JOIN closed ON member_no = pk
GROUP BY store, db, tb
