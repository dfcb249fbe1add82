SELECT request_id, request.route, coalesce(outcome, 'invalid') AS outcome,
    if(outcome = 'accepted', stock, NULL) AS on_hand_after
FROM operator_requests request LEFT JOIN ledger_entries USING (request_id)
WHERE request.route IN ('stock_received', 'stock_sold', 'stock_adjusted', 'stock_expired')
