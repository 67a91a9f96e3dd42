-- uses: document_words
WITH phrases(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)), lambda i: words[i + 1] = phrase[1])) AS place, words, phrase
    FROM document_words, phrases
), mentions AS (
    SELECT doc_id, label, place FROM places WHERE words[place + 1 : place + len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
