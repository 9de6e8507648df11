"""DuckDB reference queries for the corpus jobs that SQL can express, written independently to test the Spark code."""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS spelled
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_copies
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_copies, 0) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT
        asked.vec_id AS query_id,
        offered.vec_id,
        CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asked.vector, offered.vector)]), 0) AS BIGINT) AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS spoken,
        string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, '' ORDER BY turn, role, text) AS learned
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
), placed AS (
    SELECT lang, piece_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, row_number() OVER () AS piece_id, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), ahead AS (
    SELECT lang, list(word) OVER (PARTITION BY piece_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed
), runs AS (
    SELECT lang, run[:size] AS words FROM ahead, range(1, 5) AS sizes(size) WHERE size <= len(run)
), totals AS (
    SELECT lang, count(*) AS n FROM runs WHERE len(words) = 1 GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS f FROM runs GROUP BY lang, words HAVING f >= 30
), inner_parts AS (
    SELECT lang, words[first:last] AS words, max(f) AS longer
    FROM frequent, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, k, words[:k] AS head, words[k + 1:] AS rest
    FROM frequent LEFT JOIN inner_parts USING (lang, words), range(1, 4) AS places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT
        cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, heads.f AS l, rests.f AS r,
        CAST(CAST(a AS HUGEINT) * 2000000 // (heads.f + rests.f) AS BIGINT) AS score
    FROM cuts
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.words = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.words = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
