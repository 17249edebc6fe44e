WITH click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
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
views AS (SELECT session_id, item_id FROM v0 WHERE session_id <> ''),
counts_r AS (SELECT item_id, session_id, count(*) AS n FROM views GROUP BY item_id, session_id),
norms_r AS (SELECT item_id, sum(n) * sum(n) AS norm FROM counts_r GROUP BY item_id),
pairs_r AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.n) AS overlap
    FROM counts_r a JOIN counts_r b ON a.session_id = b.session_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
),
scored_r AS (
    SELECT p.item_id, p.neighbor_id, p.overlap, na.norm, nb.norm AS neighbor_norm,
           p.overlap::DOUBLE / (na.norm + nb.norm)::DOUBLE AS score
    FROM pairs_r p JOIN norms_r na ON na.item_id = p.item_id JOIN norms_r nb ON nb.item_id = p.neighbor_id
)
SELECT item_id, neighbor_id, overlap, norm, neighbor_norm, score, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY item_id ORDER BY score DESC) AS rank FROM scored_r)
WHERE rank <= 10
