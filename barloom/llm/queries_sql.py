"""DuckDB versions of the corpus queries expressible in SQL, matching on text rather than fingerprints or hashes."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines WHERE bare != ''
), ahead AS (
    SELECT doc_id, number, list(number) OVER three AS numbers, list(bare) OVER three AS texts,
        list(len(regexp_split_to_array(bare, '[ \t\v\f\r]+'))) OVER three AS words
    FROM filled WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last, texts[1:size] AS run
    FROM ahead, range(1, 4) AS sizes(size)
    WHERE size <= len(words) AND (size = 3 OR list_sum(words[1:size]) >= 50)
), later AS (
    FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

_WORDS = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
), words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs),
ahead AS (
    SELECT doc_id, position,
        list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), phrases AS (
    SELECT doc_id, position, array_to_string(next_words[1 : size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(next_words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(position, position + size)) AS position
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
