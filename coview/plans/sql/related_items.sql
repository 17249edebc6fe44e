WITH sv AS (
    SELECT tsid AS session_id, CAST(gno AS VARCHAR) AS item_id FROM session_views
    WHERE tsid IS NOT NULL AND gno IS NOT NULL AND tsid <> ''
),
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
)
SELECT item_id, neighbor_id, overlap, norm, neighbor_norm, score, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY item_id ORDER BY score DESC) AS rank FROM scored_r)
WHERE rank <= 10
