WITH sv AS (
    SELECT tsid AS session_id, CAST(gno AS VARCHAR) AS item_id FROM session_views
    WHERE tsid IS NOT NULL AND gno IS NOT NULL AND tsid <> ''
),
c AS (SELECT item_id, session_id, count(*) AS n FROM sv GROUP BY item_id, session_id)
SELECT a.item_id, b.item_id AS neighbor_id, sum(a.n * b.n) AS value
FROM c a JOIN c b ON a.session_id = b.session_id GROUP BY a.item_id, b.item_id
