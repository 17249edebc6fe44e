WITH click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
),
views AS (
    SELECT log_day,
           CASE WHEN len(sp) < 2 OR regexp_full_match(sp[2], '&*') THEN 'NONE'
                ELSE split_part(sp[2], '&', 1) END AS session_id,
           ip[2] AS item_id
    FROM (
        SELECT log_day, string_split(f[3], 'ts_id=') AS sp, string_split(f[6], 'show?') AS ip
        FROM click_fields
        WHERE len(f) = 6 AND contains(f[6], '/item/show?')
    )
    WHERE len(ip) >= 2 AND ip[2] <> ''
),
tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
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
v AS (SELECT item_id, count(*) AS views FROM views GROUP BY item_id),
s AS (
    SELECT item_id, count(*) AS sale_lines,
           coalesce(sum(CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN CAST(trim(quantity) AS BIGINT) END), 0) AS sold_quantity
    FROM tx GROUP BY item_id
)
SELECT coalesce(v.item_id, s.item_id) AS item_id, coalesce(v.views, 0) AS views,
       coalesce(s.sale_lines, 0) AS sale_lines, coalesce(s.sold_quantity, 0) AS sold_quantity
FROM v FULL OUTER JOIN s ON v.item_id = s.item_id
