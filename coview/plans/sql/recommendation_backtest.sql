WITH clean AS (
    SELECT tsid AS session_id, CAST(gno AS VARCHAR) AS item_id, view_time < TIMESTAMP '2024-03-11 00:00:00' AS early
    FROM session_views WHERE tsid IS NOT NULL AND gno IS NOT NULL AND tsid <> ''
),
views AS (SELECT session_id, item_id FROM clean WHERE early),
sv AS (SELECT * FROM views),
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
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id, session_id) AS pos FROM scored),
counts_r AS (SELECT item_id, session_id, count(*) AS n FROM sv GROUP BY item_id, session_id),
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
),
totals AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place FROM views GROUP BY item_id),
seen AS (SELECT DISTINCT session_id, item_id FROM clean WHERE NOT early),
cases AS (SELECT * FROM seen s WHERE (SELECT count(*) FROM seen o WHERE o.session_id = s.session_id) > 1),
offers AS (
    SELECT 'also_viewed' AS method, item_id, neighbor_id FROM r WHERE pos <= 10
    UNION ALL
    SELECT 'related_items', item_id, neighbor_id FROM scored_r
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbor_id) <= 10
    UNION ALL
    SELECT 'most_viewed', i.item_id, t.item_id FROM (SELECT DISTINCT item_id FROM cases) i JOIN totals t ON t.item_id <> i.item_id
    QUALIFY row_number() OVER (PARTITION BY i.item_id ORDER BY t.place) <= 10
),
outcomes AS (
    SELECT o.method, c.session_id, c.item_id, bool_or(s.item_id IS NOT NULL) AS hit
    FROM cases c JOIN offers o USING (item_id)
    LEFT JOIN seen s ON s.session_id = c.session_id AND s.item_id = o.neighbor_id AND s.item_id <> c.item_id
    GROUP BY ALL
),
n AS (SELECT count(*) AS cases FROM cases)
SELECT m.method, n.cases, count(o.hit) AS listed, count(*) FILTER (o.hit) AS hits,
       (count(*) FILTER (o.hit))::DOUBLE / nullif(n.cases, 0) AS hit_rate
FROM (VALUES ('also_viewed'), ('related_items'), ('most_viewed')) m(method) CROSS JOIN n LEFT JOIN outcomes o USING (method)
GROUP BY m.method, n.cases
