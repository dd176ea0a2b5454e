(
    SELECT * EXCLUDE (dt, op, event_order) FROM member_change_row
    WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY event_order[:3], member_no ORDER BY event_order DESC) = 1
)
UNION ALL BY NAME
SELECT * FROM lake_member
