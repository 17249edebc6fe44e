WITH spans AS (
    SELECT 'clicks' AS source, min(log_day) AS lo, max(log_day) AS hi FROM view_log
    UNION ALL SELECT 'transactions', min(file_day), max(file_day) FROM trans_lines
    UNION ALL SELECT 'orders', min(file_day), max(file_day) FROM order_lines
),
cal AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
present AS (
    SELECT DISTINCT 'clicks' AS source, log_day AS day FROM view_log
    UNION ALL SELECT DISTINCT 'transactions', file_day FROM trans_lines
    UNION ALL SELECT DISTINCT 'orders', file_day FROM order_lines
)
SELECT source, day FROM cal EXCEPT SELECT source, day FROM present
