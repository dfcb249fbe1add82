SELECT customer_id, full_name, phone, email, date_of_birth,
    if(date_of_birth <= '2026-04-01', year(age(DATE '2026-04-01', date_of_birth)), NULL)::INT AS age_years,
    government_id NOTNULL AS id_verified, count(sale_id) AS total_purchases,
    (sum(total_amount_payable) FILTER (status = 'completed'))::DECIMAL(22, 2) AS lifetime_value,
    min(sale_timestamp) AS first_purchase_date, max(sale_timestamp) AS last_purchase_date,
    coalesce(prescribed, 0) AS total_prescriptions
FROM customers
LEFT JOIN invoices USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS prescribed FROM prescriptions GROUP BY ALL) USING (customer_id)
GROUP BY ALL
