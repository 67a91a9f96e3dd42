WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           sha256('1:' || doc_id) AS digest,
           [CAST('0x' || digest[8 * i + 1 : 8 * i + 8] AS BIGINT) FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, n, body, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1 : n], ''), '') AS tail,
           CASE
               WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
               WHEN h[4] % 100 < 20 THEN 'spm'
               ELSE 'psm'
           END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form
           WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
           WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
           ELSE body
       END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
