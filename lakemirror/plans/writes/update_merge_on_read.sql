WITH helper AS (SELECT * EXCLUDE (dt) FROM member_change_row WHERE dt IS NULL)
(
    SELECT * EXCLUDE (op, event_order), 'helper' AS origin FROM helper
    QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY event_order DESC) = 1
        AND op <> 'DELETE'
)
UNION ALL BY NAME
SELECT *, 'base' AS origin FROM lake_member ANTI JOIN helper USING (member_no)
