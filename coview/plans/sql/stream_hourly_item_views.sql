WITH click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log 
),
v0 AS (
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
timed AS (
    SELECT log_day,
           date_trunc('hour', try_strptime(split_part(line, '@', 1), '%Y-%m-%d %H:%M:%S')) AS hour_start,
           string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log
),
kept AS (
    SELECT hour_start, string_split(f[6], 'show?') AS ip FROM timed
    WHERE hour_start IS NOT NULL AND len(f) = 6 AND contains(f[6], '/item/show?')
)
SELECT hour_start, ip[2] AS item_id, count(*) AS views FROM kept
WHERE len(ip) >= 2 AND ip[2] <> '' GROUP BY hour_start, ip[2]
