WITH RECURSIVE executed AS (
    SELECT retry_key, min(received_at) AS since, first(request_id ORDER BY received_at, request_id) AS executed_id
    FROM well_formed_requests WHERE retry_key NOTNULL GROUP BY retry_key
    UNION ALL
    SELECT retry_key, min(received_at), first(request_id ORDER BY received_at, request_id)
    FROM executed JOIN well_formed_requests USING (retry_key)
    WHERE epoch_us(received_at) - epoch_us(since) > 86400e6 GROUP BY retry_key
)
SELECT request_id, received_at, (executed_id <> request_id) IS TRUE AS replayed,
    coalesce(executed_id, request_id) AS executed_request_id
FROM well_formed_requests request
ASOF LEFT JOIN executed ON executed.retry_key = request.retry_key AND since <= received_at
