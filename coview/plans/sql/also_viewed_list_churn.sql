WITH o_click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-15'
),
o_views AS (
    SELECT log_day,
           CASE WHEN len(sp) < 2 OR regexp_full_match(sp[2], '&*') THEN 'NONE'
                ELSE split_part(sp[2], '&', 1) END AS session_id,
           ip[2] AS item_id
    FROM (
        SELECT log_day, string_split(f[3], 'ts_id=') AS sp, string_split(f[6], 'show?') AS ip
        FROM o_click_fields
        WHERE len(f) = 6 AND contains(f[6], '/item/show?')
    )
    WHERE len(ip) >= 2 AND ip[2] <> ''
),
o_item_ix AS (
    SELECT item_id, (row_number() OVER (ORDER BY cnt DESC, item_id) - 1)::DOUBLE AS idx
    FROM (SELECT item_id, count(*) AS cnt FROM o_views GROUP BY item_id)
),
o_session_ix AS (
    SELECT session_id, (row_number() OVER (ORDER BY cnt DESC, session_id) - 1)::DOUBLE AS idx
    FROM (SELECT session_id, count(*) AS cnt FROM o_views GROUP BY session_id)
),
o_raw_pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, a.session_id, 1.0 AS click
    FROM o_views a JOIN o_views b ON a.session_id = b.session_id AND a.item_id <> b.item_id
),
o_cooc AS (
    SELECT p.item_id, p.neighbor_id, p.session_id, ia.idx AS item_idx, ib.idx AS neighbor_idx,
           s.idx AS session_idx, sum(p.click) AS click
    FROM o_raw_pairs p
    JOIN o_item_ix ia ON ia.item_id = p.item_id
    JOIN o_item_ix ib ON ib.item_id = p.neighbor_id
    JOIN o_session_ix s ON s.session_id = p.session_id
    GROUP BY ALL
),
o_scored AS (
    SELECT *, click / (sqrt(least(neighbor_idx * neighbor_idx + session_idx * session_idx + click * click, 2147483647.0))
                     * sqrt(least(item_idx * item_idx + session_idx * session_idx + click * click, 2147483647.0))) AS score
    FROM o_cooc
),
o_ranked AS (
    SELECT *, rank() OVER (PARTITION BY item_id ORDER BY score DESC) AS rank FROM o_scored
),
o_lists AS (SELECT item_id, list(neighbor_id ORDER BY rank, neighbor_id) AS neighbors
FROM o_ranked WHERE rank <= 10 GROUP BY item_id),
n_click_fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-16' AND DATE '2024-04-30'
),
n_views AS (
    SELECT log_day,
           CASE WHEN len(sp) < 2 OR regexp_full_match(sp[2], '&*') THEN 'NONE'
                ELSE split_part(sp[2], '&', 1) END AS session_id,
           ip[2] AS item_id
    FROM (
        SELECT log_day, string_split(f[3], 'ts_id=') AS sp, string_split(f[6], 'show?') AS ip
        FROM n_click_fields
        WHERE len(f) = 6 AND contains(f[6], '/item/show?')
    )
    WHERE len(ip) >= 2 AND ip[2] <> ''
),
n_item_ix AS (
    SELECT item_id, (row_number() OVER (ORDER BY cnt DESC, item_id) - 1)::DOUBLE AS idx
    FROM (SELECT item_id, count(*) AS cnt FROM n_views GROUP BY item_id)
),
n_session_ix AS (
    SELECT session_id, (row_number() OVER (ORDER BY cnt DESC, session_id) - 1)::DOUBLE AS idx
    FROM (SELECT session_id, count(*) AS cnt FROM n_views GROUP BY session_id)
),
n_raw_pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, a.session_id, 1.0 AS click
    FROM n_views a JOIN n_views b ON a.session_id = b.session_id AND a.item_id <> b.item_id
),
n_cooc AS (
    SELECT p.item_id, p.neighbor_id, p.session_id, ia.idx AS item_idx, ib.idx AS neighbor_idx,
           s.idx AS session_idx, sum(p.click) AS click
    FROM n_raw_pairs p
    JOIN n_item_ix ia ON ia.item_id = p.item_id
    JOIN n_item_ix ib ON ib.item_id = p.neighbor_id
    JOIN n_session_ix s ON s.session_id = p.session_id
    GROUP BY ALL
),
n_scored AS (
    SELECT *, click / (sqrt(least(neighbor_idx * neighbor_idx + session_idx * session_idx + click * click, 2147483647.0))
                     * sqrt(least(item_idx * item_idx + session_idx * session_idx + click * click, 2147483647.0))) AS score
    FROM n_cooc
),
n_ranked AS (
    SELECT *, rank() OVER (PARTITION BY item_id ORDER BY score DESC) AS rank FROM n_scored
),
n_lists AS (SELECT item_id, list(neighbor_id ORDER BY rank, neighbor_id) AS neighbors
FROM n_ranked WHERE rank <= 10 GROUP BY item_id),
both_lists AS (
    SELECT coalesce(o.item_id, n.item_id) AS item_id,
           coalesce(o.neighbors, []::VARCHAR[]) AS old, coalesce(n.neighbors, []::VARCHAR[]) AS new
    FROM o_lists o FULL OUTER JOIN n_lists n ON o.item_id = n.item_id
)
SELECT item_id, len(old) AS before_len, len(new) AS after_len,
       len(list_distinct(list_filter(new, lambda x: NOT list_contains(old, x)))) AS added,
       len(list_distinct(list_filter(old, lambda x: NOT list_contains(new, x)))) AS removed
FROM both_lists
