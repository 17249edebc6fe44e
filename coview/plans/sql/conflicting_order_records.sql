WITH rec_lines AS (SELECT * FROM order_lines ),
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
SELECT order_id, count(*) AS records, list_sort(list(DISTINCT category)) AS categories,
       count(DISTINCT category) >= 2 AS conflicting
FROM rec GROUP BY order_id HAVING count(*) >= 2
