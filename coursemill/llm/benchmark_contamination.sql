-- uses: document_words
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place, words, size
    FROM document_words, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.size)) AS place
    FROM stretches JOIN windows ON phrase = words[place + 1 : place + stretches.size]
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
