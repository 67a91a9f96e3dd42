-- The log's rows per UTC day, once it is stored as the first export.
SELECT epoch_ms(entered_ms)::DATE AS entered_date, 1 AS export_no, count(*) AS records FROM access_log GROUP BY ALL
