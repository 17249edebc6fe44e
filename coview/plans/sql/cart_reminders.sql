WITH click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
),
timed AS (
    SELECT log_day, line, f, CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS t, string_split(f[3], 'ts_id=') AS sp,
           regexp_extract(f[3], '(^|&)uid=([^&]*)', 2) AS uid
    FROM click_fields
),
clicks AS (
    SELECT log_day, line, f, t,
           CASE WHEN regexp_full_match(uid, '[0-9]*[1-9][0-9]*') THEN ltrim(uid, '0') END AS person,
           CASE WHEN len(sp) < 2 OR regexp_full_match(sp[2], '&*') THEN 'NONE'
                ELSE split_part(sp[2], '&', 1) END AS session_id
    FROM timed
),
views AS (
    SELECT *, string_split(f[6], 'show?')[2] AS full_item FROM clicks
    WHERE len(f) = 6 AND contains(f[6], '/item/show?') AND string_split(f[6], 'show?')[2] <> ''
),
tx_lines AS (SELECT * FROM trans_lines WHERE file_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
tx_header AS (
    SELECT line AS header FROM tx_lines
    WHERE file_day = (SELECT min(file_day) FROM tx_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
sales AS (
    SELECT line, ltrim(f[4][2:], '0') AS person, f[2] AS item_id, f[7] AS quantity, CASE WHEN regexp_full_match(f[8], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(f[8], '%Y-%m-%d %H:%M:%S') END AS t
    FROM (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM tx_lines)
    WHERE line <> (SELECT header FROM tx_header) AND len(f) >= 7 AND regexp_full_match(f[4], 'B[0-9]*[1-9][0-9]*')
),
carts AS (
    SELECT person, split_part(f[6][strpos(f[6], '/cart?') + 6:], '&', 1) AS item_id, max(t) AS carted_at
    FROM clicks WHERE len(f) = 6 AND contains(f[6], '/cart?') AND person IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
)
SELECT person AS person_id, item_id, carted_at FROM carts c
WHERE item_id <> '' AND NOT EXISTS (
    SELECT 1 FROM sales s WHERE s.person = c.person AND s.item_id = c.item_id AND s.t >= c.carted_at
)
