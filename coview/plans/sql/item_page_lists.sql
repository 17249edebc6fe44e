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
rec_lines AS (SELECT * FROM order_lines WHERE file_day BETWEEN DATE '2024-03-02' AND DATE '2024-04-30'),
rec_header AS (
    SELECT line AS header FROM rec_lines
    WHERE file_day = (SELECT min(file_day) FROM rec_lines) AND line_no = 0
    ORDER BY file_name LIMIT 1
),
rec AS (
    SELECT file_day, f[3] AS order_id, f[4] AS class_code, substr(f[4], 1, 4) AS category
    FROM (SELECT file_day, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rec_lines)
    WHERE line <> (SELECT header FROM rec_header) AND len(f) >= 4 AND length(f[4]) >= 4
),
joined AS (
    SELECT tx.file_day, tx.order_id, tx.item_id, tx.quantity, rec.category
    FROM tx JOIN rec ON tx.order_id = rec.order_id
),
hot AS (SELECT * FROM joined WHERE category NOT IN ('null', '0025')),
hot_ranked AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY quantity DESC) AS rank FROM hot),
also_lists AS (SELECT item_id, list(neighbor_id ORDER BY rank, neighbor_id) AS neighbors
FROM ranked WHERE rank <= 10 GROUP BY item_id),
hot_lists AS (SELECT category, list(item_id ORDER BY rank, item_id) AS items FROM hot_ranked WHERE rank <= 29 GROUP BY category),
item_category AS (
    SELECT item_id, category FROM (SELECT item_id, category, count(*) AS n FROM hot GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category) = 1
),
offers AS (
    SELECT v.item_id, coalesce(a.neighbors, []) AS neighbors,
           list_filter(list_concat(coalesce(a.neighbors, []), coalesce(h.items, [])), lambda x: x <> v.item_id) AS ids
    FROM (SELECT DISTINCT item_id FROM views) v
    LEFT JOIN also_lists a USING (item_id) LEFT JOIN item_category c USING (item_id) LEFT JOIN hot_lists h USING (category)
),
merged AS (
    SELECT item_id, neighbors, list_filter(ids, lambda x, i: list_position(ids, x) = i)[1:10] AS items FROM offers
)
SELECT item_id, items, len(list_filter(items, lambda x: list_contains(neighbors, x)))::INTEGER AS also_viewed_count FROM merged
