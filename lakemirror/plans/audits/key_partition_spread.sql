SELECT db, tb, count(*) AS row_keys, count(*) FILTER (partitions > 1) AS spread_keys,
    count(*) FILTER (at_latest > 1) AS undecided_keys
FROM (
    SELECT db, tb, count(DISTINCT msg_partition) AS partitions,
        count(DISTINCT msg_partition) FILTER (ts = latest_ts) AS at_latest
    FROM (SELECT *, max(ts) OVER (PARTITION BY db, tb, dt, pk) AS latest_ts FROM change)
    GROUP BY db, tb, dt, pk
)
GROUP BY db, tb
