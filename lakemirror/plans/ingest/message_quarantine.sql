SELECT msg_partition, msg_offset,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
        WHEN NOT parsed THEN 'not_object'
        WHEN msg_type IS NULL THEN 'no_type'
        WHEN op IN ('INSERT', 'UPDATE', 'DELETE') AND missing_member IS NOT NULL
            THEN 'missing_member'
    END AS reason,
    if(reason = 'missing_member', missing_member, NULL) AS member_name,
    CAST(octet_length(payload) AS INTEGER) AS payload_bytes
FROM envelope
WHERE reason IS NOT NULL
