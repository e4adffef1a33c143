"""DuckDB SQL reference implementations of some corpus jobs, explicitly enumerating every window, token and piece."""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words, least(13, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)])
    AS phrase FROM items WHERE width > 0),
places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, array_to_string(run[:width], ' ') AS phrase FROM runs, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

REPEATED_PASSAGE_REPORT_SQL = r"""
WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)),
phrases AS (
    SELECT *, string_agg(word, ' ')
              OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS phrase
    FROM places),
repeats AS (SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen FROM phrases),
judged AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

# The context-independent (unigram) columns of the language model job. Requires a held_out column on documents.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes GROUP BY ALL
"""

LETTER_RUNS_CTE = """runs AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+')) AS word
    FROM documents)"""

# The remaining CTEs and final SELECT of a WITH RECURSIVE query that has already defined occurrences(word).
SPELLING_GROUPS_QUERY = """
words AS MATERIALIZED (SELECT word, count(*) AS n FROM occurrences GROUP BY word HAVING n >= 5 AND length(word) >= 6),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
shortened AS (SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened),
nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON other = words.word GROUP BY near.word),
formed AS MATERIALIZED (SELECT *, IF(best_n >= 5 * n, best, NULL) AS form FROM words LEFT JOIN nearest USING (word)),
chains AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN chains ON form = chains.word)
SELECT word, form, root, n, coalesce(n_near, 0) AS n_near, IF(form IS NULL, NULL, best_n) AS form_n
FROM formed JOIN chains USING (word)
"""

SPELLING_VARIANTS_SQL = f"WITH RECURSIVE {LETTER_RUNS_CTE}, occurrences AS (FROM runs), {SPELLING_GROUPS_QUERY}"

FILL_IN_MIDDLE_REPORT_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           '<P>' || left(whole, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m, '<S>' || substr(whole, b + 1) AS s,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, IF(form = 'plain', NULL, a) AS prefix_chars, IF(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
