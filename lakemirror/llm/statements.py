"""Brute-force DuckDB reference SQL for the queries, run against views of a corpus directory.

For queries that include model predictions, the SQL returns only the model-independent columns.
"""

QUALITY_COUNTS_SQL = r"""
WITH doc AS (
    SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), line AS (
    SELECT r, unnest(string_split(text, chr(10))) AS line FROM doc
), repeated_line AS (
    SELECT r, count(*) - count(DISTINCT line) AS n
    FROM line WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY r
), word AS (
    SELECT r, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM doc
), triple AS (
    SELECT r, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM word WINDOW w AS (PARTITION BY r ORDER BY place)
), repeated_word AS (
    SELECT r, count(DISTINCT place + step) AS n
    FROM (FROM triple WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY r, triple) > 1),
         range(3) AS steps(step)
    GROUP BY r
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_line.n, 0) AS n_dup_lines,
       coalesce(repeated_word.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM doc LEFT JOIN repeated_line USING (r) LEFT JOIN repeated_word USING (r)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH source AS (
    SELECT row_number() OVER () AS r, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), width AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM source WHERE is_item AND len(words) > 0
), word AS (
    SELECT r, is_item, id, len(words) AS n, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM source
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY r ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM word
), passage AS (
    SELECT r, is_item, id, width, place, array_to_string(words[:width], ' ') AS passage
    FROM ahead, width WHERE len(words) >= width AND (NOT is_item OR width = least(n, 10))
), hit AS (
    SELECT doc.r, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS at
    FROM passage AS doc JOIN passage AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), overlap AS (
    SELECT r, count(DISTINCT hit.at) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit GROUP BY r
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       overlap.n_hit IS NOT NULL AS contaminated
FROM source LEFT JOIN overlap USING (r) WHERE NOT is_item
"""

UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE doc AS (
    SELECT row_number() OVER () AS r, doc_id, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents
), crc_step(r, digits, step, crc) AS (
    -- CRC-32 bit by bit; 3988292384 is its reflected polynomial.
    SELECT r, doc_id::VARCHAR, 0, 4294967295 FROM doc
    UNION ALL
    SELECT r, digits, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1))
    FROM crc_step WHERE step < 8 * length(digits)
), fold AS (
    SELECT r, xor(crc, 4294967295) % 10 = 0 AS held_out
    FROM crc_step WHERE step = 8 * length(digits)
), token AS (
    SELECT r, doc_id, held_out, unnest(tokens) AS token FROM doc LEFT JOIN fold USING (r)
), counted AS (
    SELECT token, count(*) AS c FROM token WHERE NOT held_out GROUP BY token
), total AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM token LEFT JOIN counted USING (token), total GROUP BY r, doc_id, held_out, n
"""

REPEATED_SUBSTRINGS_SQL = r"""
WITH doc AS (
    SELECT row_number() OVER () AS r, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word AS (
    SELECT r, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM doc
), ahead AS (
    SELECT *, if(count(*) OVER w = 35, string_agg(word, ' ') OVER w, NULL) AS passage
    FROM word WINDOW w AS (PARTITION BY r ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), start AS (
    SELECT r, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM ahead
), judged AS (
    SELECT r, place, word,
           bool_or(repeats) OVER (PARTITION BY r ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM start
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM doc LEFT JOIN judged USING (r) GROUP BY r, doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE doc AS (
    SELECT row_number() OVER () AS r, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word AS (
    SELECT r, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM doc
), shingle AS (
    SELECT DISTINCT r, string_agg(word, ' ') OVER w AS shingle
    FROM word WINDOW w AS (PARTITION BY r ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER w = least(n, 4)
), sized AS (
    SELECT r, count(*) AS n FROM shingle GROUP BY r
), shared AS (
    SELECT a.r AS a, b.r AS b, count(*) AS n
    FROM shingle AS a JOIN shingle AS b USING (shingle) WHERE a.r <> b.r GROUP BY ALL
), link AS (
    SELECT a, b FROM shared JOIN sized AS x ON x.r = a JOIN sized AS y ON y.r = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(r, id) AS (
    SELECT r, doc_id FROM doc UNION SELECT b, id FROM reach JOIN link ON a = r
), component AS (
    SELECT r, min(id) AS component_id FROM reach GROUP BY r
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM doc JOIN component USING (r) LEFT JOIN sized USING (r)
"""
