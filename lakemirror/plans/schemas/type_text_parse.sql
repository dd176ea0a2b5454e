WITH part AS (
    SELECT mysql_type,
        trim(lower(mysql_type), ' ') AS text,
        regexp_matches(text, '^(decimal|numeric)($|[ (])') AS is_exact,
        replace(regexp_extract(text, '^\w+ *\(([^)]*)\)', 1), ' ', '') AS inside,
        CASE WHEN is_exact AND NOT contains(text, '(') THEN ['38', '18']
            WHEN is_exact AND regexp_full_match(inside, '[0-9]+,-?[0-9]+') THEN split(inside, ',')
            WHEN regexp_full_match(inside, '[0-9]+') THEN [inside, '0']
            ELSE ['0', '0']
        END AS numbers
    FROM (SELECT mysql_type FROM declaration UNION SELECT mysql_type FROM source_columns)
)
SELECT mysql_type, split_part(text, '(', 1) AS type_name,
    CAST(numbers[1] AS INTEGER) AS type_precision, CAST(numbers[2] AS INTEGER) AS type_scale,
    NOT contains(text, 'unsigned') AS is_signed
FROM part
