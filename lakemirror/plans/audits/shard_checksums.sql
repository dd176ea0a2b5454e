SELECT db, tb, dt, md5(pk)[:1] AS bucket, count(*) AS live_rows,
    bit_xor(CAST('0x' || md5(row_text)[:15] AS BIGINT)) AS checksum
FROM live_row
GROUP BY ALL
