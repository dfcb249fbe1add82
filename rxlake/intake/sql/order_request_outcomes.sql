WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY received_at, request_id) AS turn
    FROM operator_requests WHERE route IN ('order_approve', 'order_send', 'order_receive', 'order_cancel')
), moves(route, status, target) AS (
    VALUES ('order_approve', 'DRAFT', 'APPROVED'), ('order_send', 'APPROVED', 'SENT'), ('order_receive', 'SENT', 'RECEIVED'),
        ('order_cancel', 'DRAFT', 'CANCELLED'), ('order_cancel', 'APPROVED', 'CANCELLED')
), replay AS (
    SELECT po_id, 0::BIGINT AS turn, status, NULL::VARCHAR AS moved_to FROM pending_orders
    UNION ALL
    SELECT request.po_id, request.turn, coalesce(target, replay.status), target
    FROM replay JOIN numbered request ON request.po_id = replay.po_id AND request.turn = replay.turn + 1
    LEFT JOIN moves USING (route, status)
)
SELECT request_id, po_id, route, coalesce(lower(moved_to), 'not_found_or_' || CASE route
    WHEN 'order_approve' THEN 'wrong_state' WHEN 'order_send' THEN 'not_approved'
    WHEN 'order_receive' THEN 'not_sent' ELSE 'already_terminal' END) AS result, status AS status_after
FROM numbered LEFT JOIN replay USING (po_id, turn)
