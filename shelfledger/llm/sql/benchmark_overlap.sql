WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *,
        list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS next_words
    FROM placed
), passages AS (
    SELECT row_id, is_item, id, place, size, array_to_string(next_words[:size], ' ') AS passage
    FROM (SELECT *, unnest((FROM sizes)) AS size FROM ahead)
    WHERE len(next_words) >= size AND (NOT is_item OR size = least(n_words, 13))
), hit_words AS (
    SELECT doc.row_id, item.id AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT row_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
    FROM hit_words
    GROUP BY 1
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
