-- The well-formed stock requests, replayed lot by lot, with the outcome and stock after each.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY product_id, warehouse_id, batch_number) AS lot,
        row_number() OVER (PARTITION BY product_id, warehouse_id, batch_number ORDER BY received_at, request_id) AS turn
    FROM well_formed_requests
), replay AS (
    SELECT DISTINCT lot, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, NULL::BIGINT AS stock,
        []::STRUCT(key VARCHAR, since TIMESTAMPTZ)[] AS accepted
    FROM numbered
    UNION ALL
    SELECT lot, turn, verdict, if(verdict = 'accepted', greatest(coalesce(stock, 0) + delta, 0), stock),
        if(verdict = 'accepted', list_append(recent, {key: retry_key, since: received_at}), recent)
    FROM (
        SELECT request.*, stock,
            list_filter(accepted, lambda entry: epoch_us(received_at) - epoch_us(entry.since) <= 86400e6) AS recent,
            CASE WHEN list_contains(list_transform(recent, lambda entry: entry.key), retry_key) THEN 'replayed'
                 WHEN route <> 'stock_received' AND stock ISNULL THEN 'unknown_lot'
                 WHEN route IN ('stock_sold', 'stock_expired') AND -delta > stock THEN 'insufficient_stock'
                 ELSE 'accepted' END AS verdict
        FROM replay JOIN numbered request ON request.lot = replay.lot AND request.turn = replay.turn + 1)
)
SELECT numbered.*, outcome, stock FROM numbered JOIN replay USING (lot, turn)
