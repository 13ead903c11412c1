WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed
    WINDOW w AS (PARTITION BY row_id ORDER BY place)
), twice AS (
    SELECT row_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_id, phrase) > 1
), repeated AS (
    SELECT row_id, count(DISTINCT word_place) AS repeat_words
    FROM (SELECT row_id, unnest(range(place, place + 3)) AS word_place FROM twice)
    GROUP BY 1
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 10 * n_dup_lines <= 3 * len(lines)
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars AS kept
FROM split LEFT JOIN repeated USING (row_id)
