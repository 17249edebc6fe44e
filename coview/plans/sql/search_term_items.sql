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
asked AS (
    SELECT session_id, t, array_to_string(f[6:], '@') AS path FROM clicks WHERE len(f) >= 6
),
parts AS (
    SELECT session_id, t,
           list_filter(string_split(path[strpos(path, '/search?') + 8:], '&'), lambda x: starts_with(x, 'q='))[1] AS q
    FROM asked WHERE contains(path, '/search?') AND t IS NOT NULL AND session_id NOT IN ('NONE', '')
),
searches AS (
    SELECT session_id, t, trim(regexp_replace(lower(q[3:]), '[+ ]+', ' ', 'g'), ' ') AS term FROM parts WHERE q IS NOT NULL
),
opened AS (
    SELECT DISTINCT session_id, t, split_part(full_item, '&', 1) AS item_id
    FROM views WHERE t IS NOT NULL AND session_id NOT IN ('NONE', '')
),
belongs AS (
    SELECT o.session_id, o.item_id, s.term FROM opened o JOIN searches s ON s.session_id = o.session_id AND s.t <= o.t
    WHERE s.term <> '' AND o.item_id <> ''
    QUALIFY row_number() OVER (PARTITION BY o.session_id, o.t, o.item_id ORDER BY s.t DESC, s.term) = 1
),
counted AS (SELECT term, item_id, count(DISTINCT session_id) AS sessions FROM belongs GROUP BY ALL)
SELECT term, item_id, sessions, rank() OVER (PARTITION BY term ORDER BY sessions DESC) AS rank
FROM counted QUALIFY rank <= 10
