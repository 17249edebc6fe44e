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
)
SELECT 'item' AS kind, item_id AS label, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, item_id) - 1)::DOUBLE AS idx
FROM views GROUP BY item_id
UNION ALL
SELECT 'session', session_id, count(*), (row_number() OVER (ORDER BY count(*) DESC, session_id) - 1)::DOUBLE
FROM views GROUP BY session_id
