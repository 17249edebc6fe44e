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
items AS (SELECT DISTINCT item_id FROM views),
hashed AS (SELECT item_id, list_reduce(list_transform(string_split(item_id, ''), lambda c: unicode(c)::BIGINT), lambda acc, x: (acc * 31 + x) % 4294967296, 0::BIGINT) AS h FROM items)
SELECT item_id, CAST((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10 + 10 AS VARCHAR) AS shard FROM hashed
