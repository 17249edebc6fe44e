WITH d0_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-23' AND DATE '2024-04-21'),
d0_tx_header AS (
    SELECT line AS header FROM d0_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d0_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d0_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d0_tx_lines)
    WHERE line <> (SELECT header FROM d0_tx_header) AND len(f) >= 7
),
d0_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-22' AND DATE '2024-04-21'),
d0_rec_header AS (
    SELECT line AS header FROM d0_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d0_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d0_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d0_rec_lines)
    WHERE line <> (SELECT header FROM d0_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d0_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d0_tx t JOIN d0_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d1_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-24' AND DATE '2024-04-22'),
d1_tx_header AS (
    SELECT line AS header FROM d1_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d1_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d1_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d1_tx_lines)
    WHERE line <> (SELECT header FROM d1_tx_header) AND len(f) >= 7
),
d1_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-23' AND DATE '2024-04-22'),
d1_rec_header AS (
    SELECT line AS header FROM d1_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d1_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d1_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d1_rec_lines)
    WHERE line <> (SELECT header FROM d1_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d1_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d1_tx t JOIN d1_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d2_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-25' AND DATE '2024-04-23'),
d2_tx_header AS (
    SELECT line AS header FROM d2_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d2_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d2_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d2_tx_lines)
    WHERE line <> (SELECT header FROM d2_tx_header) AND len(f) >= 7
),
d2_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-24' AND DATE '2024-04-23'),
d2_rec_header AS (
    SELECT line AS header FROM d2_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d2_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d2_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d2_rec_lines)
    WHERE line <> (SELECT header FROM d2_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d2_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d2_tx t JOIN d2_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d3_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-26' AND DATE '2024-04-24'),
d3_tx_header AS (
    SELECT line AS header FROM d3_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d3_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d3_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d3_tx_lines)
    WHERE line <> (SELECT header FROM d3_tx_header) AND len(f) >= 7
),
d3_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-25' AND DATE '2024-04-24'),
d3_rec_header AS (
    SELECT line AS header FROM d3_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d3_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d3_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d3_rec_lines)
    WHERE line <> (SELECT header FROM d3_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d3_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d3_tx t JOIN d3_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d4_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-27' AND DATE '2024-04-25'),
d4_tx_header AS (
    SELECT line AS header FROM d4_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d4_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d4_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d4_tx_lines)
    WHERE line <> (SELECT header FROM d4_tx_header) AND len(f) >= 7
),
d4_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-26' AND DATE '2024-04-25'),
d4_rec_header AS (
    SELECT line AS header FROM d4_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d4_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d4_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d4_rec_lines)
    WHERE line <> (SELECT header FROM d4_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d4_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d4_tx t JOIN d4_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d5_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-28' AND DATE '2024-04-26'),
d5_tx_header AS (
    SELECT line AS header FROM d5_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d5_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d5_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d5_tx_lines)
    WHERE line <> (SELECT header FROM d5_tx_header) AND len(f) >= 7
),
d5_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-27' AND DATE '2024-04-26'),
d5_rec_header AS (
    SELECT line AS header FROM d5_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d5_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d5_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d5_rec_lines)
    WHERE line <> (SELECT header FROM d5_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d5_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d5_tx t JOIN d5_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d6_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-29' AND DATE '2024-04-27'),
d6_tx_header AS (
    SELECT line AS header FROM d6_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d6_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d6_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d6_tx_lines)
    WHERE line <> (SELECT header FROM d6_tx_header) AND len(f) >= 7
),
d6_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-28' AND DATE '2024-04-27'),
d6_rec_header AS (
    SELECT line AS header FROM d6_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d6_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d6_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d6_rec_lines)
    WHERE line <> (SELECT header FROM d6_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d6_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d6_tx t JOIN d6_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d7_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-30' AND DATE '2024-04-28'),
d7_tx_header AS (
    SELECT line AS header FROM d7_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d7_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d7_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d7_tx_lines)
    WHERE line <> (SELECT header FROM d7_tx_header) AND len(f) >= 7
),
d7_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-02-29' AND DATE '2024-04-28'),
d7_rec_header AS (
    SELECT line AS header FROM d7_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d7_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d7_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d7_rec_lines)
    WHERE line <> (SELECT header FROM d7_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d7_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d7_tx t JOIN d7_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d8_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-03-31' AND DATE '2024-04-29'),
d8_tx_header AS (
    SELECT line AS header FROM d8_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d8_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d8_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d8_tx_lines)
    WHERE line <> (SELECT header FROM d8_tx_header) AND len(f) >= 7
),
d8_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-03-01' AND DATE '2024-04-29'),
d8_rec_header AS (
    SELECT line AS header FROM d8_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d8_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d8_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d8_rec_lines)
    WHERE line <> (SELECT header FROM d8_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d8_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d8_tx t JOIN d8_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
),
d9_tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
d9_tx_header AS (
    SELECT line AS header FROM d9_tx_lines
    WHERE file_day = (SELECT min(file_day) FROM d9_tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d9_tx AS (
    SELECT file_day, f[2] AS item_id, f[6] AS order_id, f[7] AS quantity,
           CASE WHEN len(f) >= 8 THEN f[8] END AS trans_time
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d9_tx_lines)
    WHERE line <> (SELECT header FROM d9_tx_header) AND len(f) >= 7
),
d9_rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-03-02' AND DATE '2024-04-30'),
d9_rec_header AS (
    SELECT line AS header FROM d9_rec_lines
    WHERE file_day = (SELECT min(file_day) FROM d9_rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
d9_rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM d9_rec_lines)
    WHERE line <> (SELECT header FROM d9_rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
d9_ranked AS (
    SELECT t.item_id, r.category, rank() OVER (PARTITION BY r.category ORDER BY t.quantity DESC) AS rank
    FROM d9_tx t JOIN d9_rec r ON t.order_id = r.order_id WHERE r.category NOT IN ('null', '0025')
)
SELECT DATE '2024-04-22' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d0_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-23' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d1_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-24' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d2_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-25' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d3_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-26' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d4_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-27' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d5_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-28' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d6_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-29' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d7_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-04-30' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d8_ranked WHERE rank <= 29 GROUP BY category
UNION ALL
SELECT DATE '2024-05-01' AS as_of, category, list(item_id ORDER BY rank, item_id) AS items
FROM d9_ranked WHERE rank <= 29 GROUP BY category
