WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\s\v]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS gram
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place
          FROM (FROM windows WHERE gram IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1))
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, body, words, lines, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, list_sum(list_transform([
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        10 * n_symbols > n_words,
        word_chars NOT BETWEEN 2 * n_words AND 15 * n_words,
        100 * len(list_filter(words, lambda w:
            regexp_matches(w, '[A-Za-z\xC0-\x{1FFF}\x{3000}-\x{FFFF}]'))) < 70 * n_words,
        100 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]')) > word_chars,
        100 * n_dup_lines > 30 * n_lines,
        2 * len(regexp_extract_all(body, '[A-Z]')) > word_chars,
        4 * len(regexp_extract_all(body, '[0-9]')) > word_chars,
        100 * len(list_filter(lines, lambda l:
            regexp_matches(l, '[.!?"''”»。！？][\s\v]*$'))) < 12 * n_lines,
        100 * len(list_filter(lines, lambda l:
            regexp_matches(l, '^[\s\v]*[-*•◦▪]'))) > 90 * n_lines,
        100 * len(list_filter(lines, lambda l:
            regexp_matches(l, '(\.\.\.|…)[\s\v]*$'))) > 30 * n_lines
    ], lambda fails, place: fails::INTEGER << (place - 1)))::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 > 0 AS base_failed,
       failure_bits & 63 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       failure_bits
FROM judged
