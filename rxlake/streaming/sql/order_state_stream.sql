SELECT o.po_id, coalesce(last(status_after ORDER BY r.received_at, r.request_id), o.status) AS status,
    coalesce(max(r.received_at) FILTER (result = 'approved'), o.approved_at) AS approved_at,
    coalesce(max(coalesce(operator_name, 'webapp')) FILTER (result = 'approved'), o.approved_by) AS approved_by,
    coalesce(max(r.received_at) FILTER (result = 'sent'), o.sent_at) AS sent_at,
    coalesce(max(r.received_at) FILTER (result = 'received'), o.received_at) AS received_at,
    count(*) FILTER (result NOT LIKE 'not_found%') AS applied_requests,
    count(*) FILTER (result LIKE 'not_found%') AS refused_requests
FROM pending_orders o LEFT JOIN order_request_outcomes USING (po_id) LEFT JOIN operator_requests r USING (request_id)
GROUP BY o.po_id, o.status, o.approved_at, o.approved_by, o.sent_at, o.received_at
