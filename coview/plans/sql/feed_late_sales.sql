WITH tx_lines AS (SELECT * FROM trans_lines ),
tx_header AS (
    SELECT line AS header FROM tx_lines
    WHERE file_day = (SELECT min(file_day) FROM tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM tx_lines)
    WHERE line <> (SELECT header FROM tx_header) AND len(f) >= 7
),
t AS (SELECT file_day, try_strptime(trans_time, '%Y-%m-%d %H:%M:%S') AS ts FROM tx)
SELECT file_day, CAST(file_day - CAST(ts AS DATE) AS INTEGER) AS delay_days, count(*) AS lines
FROM t WHERE ts IS NOT NULL AND file_day <> CAST(ts AS DATE) GROUP BY ALL
