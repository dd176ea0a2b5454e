SELECT db, tb, make_timestamp(from_us) AS silent_from, make_timestamp(until_us) AS silent_until
FROM (
    SELECT db, tb, from_us, lead(from_us) OVER (PARTITION BY db, tb ORDER BY from_us) AS until_us
    FROM (SELECT DISTINCT db, tb, epoch_us(msg_time) AS from_us FROM data_message)
)
WHERE coalesce(until_us, (SELECT epoch_us(max(msg_time)) FROM message)) - from_us > 1800000000
