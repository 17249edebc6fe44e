WITH t AS (
    SELECT log_day, try_strptime(split_part(line, '@', 1), '%Y-%m-%d %H:%M:%S') AS ts FROM view_log
)
SELECT log_day, CAST(log_day - CAST(ts AS DATE) AS INTEGER) AS delay_days, count(*) AS lines
FROM t WHERE ts IS NOT NULL AND log_day <> CAST(ts AS DATE)
GROUP BY ALL
