-- The log rows of the default date range.
SELECT *, epoch_ms(entered_ms)::DATE AS entered_date
FROM access_log
WHERE entered_date >= DATE '2021-01-01' AND entered_date < DATE '2021-11-12'
