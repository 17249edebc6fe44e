WITH transactions_l AS (SELECT * FROM trans_lines),
transactions_h AS (
    SELECT line AS header FROM transactions_l WHERE file_day = (SELECT min(file_day) FROM transactions_l) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
transactions_c AS (
    SELECT file_day, file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f,
           line = (SELECT header FROM transactions_h) AS is_header
    FROM transactions_l
),
transactions_q AS (
    SELECT 'transactions' AS feed, file_day, count(*) AS lines,
           count(*) FILTER (WHERE is_header) AS header_lines,
           count(*) FILTER (WHERE NOT is_header AND len(f) < 7) AS short_lines,
           count(*) FILTER (WHERE NOT is_header AND len(f) >= 7 AND NOT regexp_full_match(trim(f[7]), '[0-9]+')) AS bad_values,
           count(*) FILTER (WHERE NOT is_header) - count(DISTINCT line) FILTER (WHERE NOT is_header) AS repeated_lines
    FROM transactions_c GROUP BY file_day
),
orders_l AS (SELECT * FROM order_lines),
orders_h AS (
    SELECT line AS header FROM orders_l WHERE file_day = (SELECT min(file_day) FROM orders_l) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
orders_c AS (
    SELECT file_day, file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f,
           line = (SELECT header FROM orders_h) AS is_header
    FROM orders_l
),
orders_q AS (
    SELECT 'orders' AS feed, file_day, count(*) AS lines,
           count(*) FILTER (WHERE is_header) AS header_lines,
           count(*) FILTER (WHERE NOT is_header AND len(f) < 4) AS short_lines,
           count(*) FILTER (WHERE NOT is_header AND len(f) >= 4 AND (length(f[4]) < 4 OR f[4] = 'null')) AS bad_values,
           count(*) FILTER (WHERE NOT is_header) - count(DISTINCT line) FILTER (WHERE NOT is_header) AS repeated_lines
    FROM orders_c GROUP BY file_day
)
SELECT 'transactions' AS feed, file_day, line, count(*) AS copies FROM transactions_c WHERE NOT is_header
GROUP BY file_day, line HAVING count(*) >= 2
UNION ALL
SELECT 'orders', file_day, line, count(*) FROM orders_c WHERE NOT is_header GROUP BY file_day, line HAVING count(*) >= 2
