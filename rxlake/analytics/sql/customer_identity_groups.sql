WITH RECURSIVE identifiers AS (
    SELECT customer_id, kind,
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS identifier
    FROM customers UNPIVOT (value FOR kind IN (phone, email, government_id)) WHERE identifier <> ''
), reached(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reached.customer_id, other.customer_id
    FROM reached JOIN identifiers own ON own.customer_id = relative JOIN identifiers other USING (kind, identifier)
)
SELECT reached.customer_id, min(relative) AS group_id, count(DISTINCT relative) AS group_size,
    sum(total_amount_payable)::DECIMAL(22, 2) AS group_lifetime_value
FROM reached LEFT JOIN invoices ON invoices.customer_id = relative AND status = 'completed' GROUP BY ALL
