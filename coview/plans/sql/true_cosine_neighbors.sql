WITH sv AS (
    SELECT tsid AS session_id, CAST(gno AS VARCHAR) AS item_id FROM session_views
    WHERE tsid IS NOT NULL AND gno IS NOT NULL AND tsid <> ''
),
c AS (SELECT item_id, session_id, count(*) AS n FROM sv GROUP BY item_id, session_id),
sq AS (SELECT item_id, sum(n * n) AS sq FROM c GROUP BY item_id),
d AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.n * b.n) AS dot
    FROM c a JOIN c b ON a.session_id = b.session_id AND a.item_id <> b.item_id GROUP BY ALL
),
s AS (
    SELECT d.item_id, d.neighbor_id, d.dot, d.dot::DOUBLE / sqrt(sa.sq::DOUBLE * sb.sq::DOUBLE) AS cosine
    FROM d JOIN sq sa ON sa.item_id = d.item_id JOIN sq sb ON sb.item_id = d.neighbor_id
)
SELECT item_id, neighbor_id, dot, cosine, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY item_id ORDER BY cosine DESC) AS rank FROM s) WHERE rank <= 10
