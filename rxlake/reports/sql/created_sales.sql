SELECT *, quantity::BIGINT * unit_price AS revenue FROM sales_silver WHERE event_type = 'SALE_CREATED'
