"""Reference DuckDB SQL for the model-independent columns of the corpus queries. Tests compare results against it."""

UNIGRAM_BASELINE = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(folded, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents
    )
),
vocabulary AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM vocabulary)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

SECRET_FORMAT_COUNTS = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        whole, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(value) >= 6]) AS n_assign,
    len([value FOR value IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(value) >= 20]) AS n_access,
    len([value FOR value IN regexp_extract_all(whole, '[0-9a-f]+') IF length(value) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

WORDS_IN_REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
