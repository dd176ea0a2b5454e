WITH cell AS (
    SELECT db, tb, codes, unnest(map_keys(image)) AS col_name, unnest(map_values(image)) AS text
    FROM row_image
),
verdict AS (
    SELECT db, tb, col_name, text,
        CASE WHEN codes[col_name] IN (-6, 5, 4, -5) THEN 'integer'
            WHEN codes[col_name] IN (2, 3, 6, 7, 8) THEN 'number'
            WHEN codes[col_name] = 91 THEN 'date'
            WHEN codes[col_name] = 93 THEN 'datetime'
        END AS family,
        regexp_full_match(text[:10], '\d{4}-\d\d-\d\d')
            AND coalesce(TRY_CAST(text[:10] AS DATE) >= DATE '0001-01-01', false) AS starts_as_date,
        CASE family
            WHEN 'integer' THEN regexp_full_match(text, '-?\d+')
            WHEN 'number' THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            WHEN 'date' THEN starts_as_date AND length(text) = 10
            ELSE starts_as_date
                AND regexp_full_match(text[11:], ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        END AS fits
    FROM cell
)
SELECT db, tb, col_name, family, count(*) AS checked, count(*) FILTER (NOT fits) AS failed,
    min(text) FILTER (NOT fits) AS least_failed
FROM verdict
WHERE text IS NOT NULL AND family IS NOT NULL
GROUP BY db, tb, col_name, family
