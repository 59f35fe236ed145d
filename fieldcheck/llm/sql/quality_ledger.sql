WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)),
               lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS phrase
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        SELECT doc_id, place FROM phrases WHERE len(phrase) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(5) AS steps(step)
    GROUP BY doc_id
),
tops AS (
    SELECT doc_id, max(n) AS n_top_word
    FROM (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id, word)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           coalesce(len(regexp_extract_all(array_to_string(words, ''), '[#*$%&|<>]')), 0)
               AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '[.!?。！？।؟]["''”»)]*\s*$')))
               AS n_ended,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$'))) AS n_cut,
           len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦▪]\s'))) AS n_bullets,
           len(list_filter(words, lambda w: regexp_matches(w, '\p{L}'))) AS n_letter_words,
           len(list_filter(
               words,
               lambda w: regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '[\p{Ll}\p{Lt}]')
           )) AS n_upper_words,
           coalesce(n_top_word, 0) AS n_top_word
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN tops USING (doc_id)
),
ledger AS (
    SELECT *,
           (n_words < 10)::BIGINT
           + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
           + 16 * (100 * n_upper_words > 60 * n_words)::BIGINT
           + 32 * (100 * n_letter_words < 70 * n_words)::BIGINT
           + 64 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::BIGINT
           + 128 * (100 * n_top_word > 30 * n_words)::BIGINT
           + 256 * (100 * n_ended < 12 * n_lines)::BIGINT
           + 512 * (100 * n_cut > 30 * n_lines)::BIGINT
           + 1024 * (100 * n_bullets > 90 * n_lines)::BIGINT
           + 2048 * (n_words > 100000)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failures & 3) <> 0 AS base_failed,
       (failures & 63) = 0 AND bit_count(failures) <= 1 AS kept,
       failures,
       2 AS policy_version
FROM ledger
