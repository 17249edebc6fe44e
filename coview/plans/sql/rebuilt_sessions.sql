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
rows AS (
    SELECT row_number() OVER () AS n, log_day, session_id, full_item AS item_id, f[2] AS client, t,
           session_id IN ('NONE', '') AND f[2] <> '' AND t IS NOT NULL AS loose
    FROM views
),
gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY client ORDER BY t, n) <= INTERVAL 30 MINUTE, false) AS goes_on
    FROM rows WHERE loose
),
begun AS (
    SELECT *, max(CASE WHEN NOT goes_on THEN t END) OVER (PARTITION BY client ORDER BY t, n) AS begin FROM gaps
)
SELECT log_day, client || '-' || strftime(begin, '%Y%m%d%H%M%S') AS session_id, item_id FROM begun
UNION ALL
SELECT log_day, session_id, item_id FROM rows WHERE NOT loose
