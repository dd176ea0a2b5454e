WITH probe AS (
    SELECT pk, image AS text, map_keys(image) AS names, map_values(image) AS texts,
        map(names, [regexp_extract(t, '(?i)^(0|1|true|false)$') FOR t IN texts]) AS flag,
        map(names, [regexp_extract(t, '^-?\d+$') FOR t IN texts]) AS digits,
        map(names, [regexp_extract(t, '^-?\d+(\.\d+)?$') FOR t IN texts]) AS fixed,
        map(names, [regexp_extract(t, '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') FOR t IN texts]) AS floating
    FROM last_change_by_id
    WHERE db = 'ops' AND tb = 'device_probe' AND op <> 'DELETE'
)
SELECT pk,
    TRY_CAST(fixed['id'] AS DECIMAL(20, 0)) AS id,
    TRY_CAST(flag['online'] AS BOOLEAN) AS online,
    TRY_CAST(flag['armed'] AS BOOLEAN) AS armed,
    TRY_CAST(digits['muted'] AS INTEGER) AS muted,
    TRY_CAST(digits['slot'] AS INTEGER) AS slot,
    TRY_CAST(digits['beats'] AS BIGINT) AS beats,
    TRY_CAST(digits['serial'] AS BIGINT) AS serial,
    TRY_CAST(fixed['ticks'] AS DECIMAL(20, 0)) AS ticks,
    nullif(nullif(TRY_CAST(floating['heat'] AS DOUBLE), 'inf'), '-inf') AS heat,
    nullif(nullif(TRY_CAST(floating['drift'] AS FLOAT), 'inf'), '-inf') AS drift,
    nullif(nullif(TRY_CAST(floating['gain'] AS DOUBLE), 'inf'), '-inf') AS gain,
    TRY_CAST(fixed['plain'] AS DECIMAL(38, 18)) AS plain,
    TRY_CAST(fixed['whole'] AS DECIMAL(10, 0)) AS whole,
    TRY_CAST(fixed['rate'] AS DECIMAL(10, 2)) AS rate,
    TRY_CAST(fixed['mass'] AS DECIMAL(8, 3)) AS mass,
    TRY_CAST(fixed['huge'] AS DECIMAL(38, 30)) AS huge,
    if(regexp_full_match(text['built'], '\d{4}-\d\d-\d\d') AND text['built'] >= '0001',
        TRY_CAST(text['built'] AS DATE), NULL) AS built,
    text['wake'] AS wake,
    if(regexp_full_match(text['seen_at'], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
        AND text['seen_at'] >= '0001', TRY_CAST(text['seen_at'] AS TIMESTAMP), NULL) AS seen_at,
    text['made'] AS made, text['modes'] AS modes, text['spec'] AS spec, text['note'] AS note,
    unhex(array_to_string([printf('%02x', ord(c)) FOR c IN regexp_extract_all(text['mac'], '(?s).')], ''))
        AS mac,
    unhex(array_to_string([printf('%02x', ord(c)) FOR c IN regexp_extract_all(text['dump'], '(?s).')], ''))
        AS dump,
    text['spot'] AS spot
FROM probe
