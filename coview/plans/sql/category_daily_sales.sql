WITH tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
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
rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-03-02' AND DATE '2024-04-30'),
rec_header AS (
    SELECT line AS header FROM rec_lines
    WHERE file_day = (SELECT min(file_day) FROM rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rec_lines)
    WHERE line <> (SELECT header FROM rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
)
SELECT tx.file_day, rec.category, count(*) AS sale_lines,
       coalesce(sum(CASE WHEN regexp_full_match(trim(tx.quantity), '-?[0-9]+') THEN CAST(trim(tx.quantity) AS BIGINT) END), 0) AS quantity
FROM tx JOIN rec ON tx.order_id = rec.order_id GROUP BY ALL
