SELECT msg_partition, msg_offset, pos, dt, pk, row_text
FROM change_by_id
WHERE db = 'mall' AND tb = 'order_line' AND op = 'INSERT'
