WITH sv AS (
    SELECT tsid AS session_id, CAST(gno AS VARCHAR) AS item_id FROM session_views
    WHERE tsid IS NOT NULL AND gno IS NOT NULL AND tsid <> ''
)
SELECT item_id, count(*) AS total, count(*) * count(*) AS norm FROM sv GROUP BY item_id
