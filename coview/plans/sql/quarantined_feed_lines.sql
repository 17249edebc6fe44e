WITH t_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
t_header AS (
    SELECT line AS header FROM t_lines
    WHERE file_day = (SELECT min(file_day) FROM t_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
t AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM t_lines)
    WHERE line <> (SELECT header FROM t_header) AND len(f) >= 7
),
r_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-03-02' AND DATE '2024-04-30'),
r_header AS (
    SELECT line AS header FROM r_lines
    WHERE file_day = (SELECT min(file_day) FROM r_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
r AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM r_lines)
    WHERE line <> (SELECT header FROM r_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
tq AS (
    SELECT 'transactions' AS feed, file_day, line, 'short' AS reason
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM t_lines)
    WHERE line <> (SELECT header FROM t_header) AND len(f) < 7
),
rq AS (
    SELECT 'orders' AS feed, file_day, line, CASE WHEN len(f) < 4 THEN 'short' ELSE 'short_class' END AS reason
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM r_lines)
    WHERE line <> (SELECT header FROM r_header) AND (len(f) < 4 OR length(f[4]) < 4)
)
SELECT * FROM tq UNION ALL SELECT * FROM rq
