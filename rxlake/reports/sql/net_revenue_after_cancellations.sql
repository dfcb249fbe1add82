SELECT e.event_month, e.product_id, sale.currency,
    sum(if(sold, e.quantity, 0))::BIGINT AS units_sold,
    sum(if(sold, e.line_revenue, 0))::DECIMAL(30, 2) AS gross_revenue,
    sum(if(sold, 0, e.quantity))::BIGINT AS units_returned,
    sum(if(sold, 0, e.quantity::BIGINT * coalesce(sale.unit_price, 0)))::DECIMAL(30, 2) AS returned_revenue,
    (gross_revenue - returned_revenue)::DECIMAL(30, 2) AS net_revenue,
    count(*) FILTER (sale.event_id ISNULL) AS unmatched_cancellations
FROM named_sales e LEFT JOIN created_sales sale ON sale.event_id = if(sold, e.event_id, e.original_event_id)
GROUP BY e.event_month, e.product_id, sale.currency
