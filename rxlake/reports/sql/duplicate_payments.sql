SELECT payment_id, payment_date, lag(payment_id) OVER alike AS repeated_payment_id,
    lag(payment_date) OVER alike AS repeated_payment_date,
    related_sale_id, related_po_id, payer_type, payment_method, amount
FROM payments
WHERE status = 'completed' AND amount NOTNULL AND coalesce(related_sale_id, related_po_id) NOTNULL
WINDOW alike AS (
    PARTITION BY related_sale_id, related_po_id, payer_type, payment_method, amount ORDER BY payment_date, payment_id)
QUALIFY payment_date <= repeated_payment_date + INTERVAL 10 MINUTE
