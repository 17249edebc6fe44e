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
item_ix AS (
    SELECT item_id, (row_number() OVER (ORDER BY cnt DESC, item_id) - 1)::DOUBLE AS idx
    FROM (SELECT item_id, count(*) AS cnt FROM views GROUP BY item_id)
),
session_ix AS (
    SELECT session_id, (row_number() OVER (ORDER BY cnt DESC, session_id) - 1)::DOUBLE AS idx
    FROM (SELECT session_id, count(*) AS cnt FROM views GROUP BY session_id)
),
raw_pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, a.session_id, 1.0 AS click
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.item_id <> b.item_id
),
cooc AS (
    SELECT p.item_id, p.neighbor_id, p.session_id, ia.idx AS item_idx, ib.idx AS neighbor_idx,
           s.idx AS session_idx, sum(p.click) AS click
    FROM raw_pairs p
    JOIN item_ix ia ON ia.item_id = p.item_id
    JOIN item_ix ib ON ib.item_id = p.neighbor_id
    JOIN session_ix s ON s.session_id = p.session_id
    GROUP BY ALL
),
scored AS (
    SELECT *, click / (sqrt(least(neighbor_idx * neighbor_idx + session_idx * session_idx + click * click, 2147483647.0))
                     * sqrt(least(item_idx * item_idx + session_idx * session_idx + click * click, 2147483647.0))) AS score
    FROM cooc
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY item_id ORDER BY score DESC) AS rank FROM scored
)
SELECT item_id, list(neighbor_id ORDER BY rank, neighbor_id) AS neighbors
FROM ranked WHERE rank <= 10 GROUP BY item_id
