"""DuckDB reference queries for three of the jobs. The tests compare them with the job output on small tables."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id AS item_id, words, least(13, len(words)) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM items) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
