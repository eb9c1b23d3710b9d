"""DuckDB SQL for the quality verdicts. Unnests to one row per word and applies all rules at once."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER by_place AS stutters,
        list(word) OVER (by_place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM repeated),
counts AS (
    SELECT doc_id, length(body) AS n_chars, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered c WHERE c.doc_id = t.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM windows w WHERE w.doc_id = t.doc_id AND stutters) AS n_stutters
    FROM texts t)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 5 * n_symbols <= n_words AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 10 * n_letters >= 3 * n_chars AND 10 * n_capitals <= 4 * n_chars
        AND 10 * n_stutters <= 3 * n_words AND 10 * n_dup_lines <= 6 * n_lines AS kept
FROM counts
"""
