WITH request AS (
    SELECT request_id,
        if(json_valid(args), args, '{}') AS object,
        object ->> '$.path' AS path,
        lower(coalesce(object ->> '$.ifPartition', 'false')) AS by_partition,
        coalesce(object ->> '$.partitionValue', '1970-01-01') AS shard,
        CASE WHEN path IS NULL OR by_partition NOT IN ('true', 'false') THEN 'bad_args'
            WHEN path NOT IN ('mall/trade_order', 'crm/member') THEN 'no_table'
            WHEN path = 'crm/member' AND by_partition = 'true' THEN 'not_partitioned'
            ELSE 'done'
        END AS outcome
    FROM compaction_requests
)
SELECT request_id, outcome,
    CASE WHEN outcome <> 'done' THEN NULL
        WHEN path = 'crm/member' THEN (SELECT count(*) FROM lake_member)
        ELSE (SELECT count(*) FROM lake_trade_order WHERE by_partition = 'false' OR dt = shard)
    END AS rows_rewritten
FROM request
