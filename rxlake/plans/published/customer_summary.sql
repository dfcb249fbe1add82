WITH bought AS (
    SELECT customer_id, count(*) AS purchases,
        sum(total_amount_payable) FILTER (WHERE status = 'completed') AS lifetime_value,
        min(sale_timestamp) AS first_purchase_date, max(sale_timestamp) AS last_purchase_date
    FROM {db}.invoices GROUP BY ALL
), prescribed AS (
    SELECT customer_id, count(*) AS scripts FROM {db}.prescriptions GROUP BY ALL
)
SELECT customer_id, full_name, phone, email, date_of_birth,
    IF(date_of_birth <= {today},
        year({today}) - year(date_of_birth) - int(date_format(date_of_birth, 'MMdd') > date_format({today}, 'MMdd')),
        NULL) AS age_years,
    government_id IS NOT NULL AS id_verified, coalesce(purchases, 0) AS total_purchases, lifetime_value,
    first_purchase_date, last_purchase_date, coalesce(scripts, 0) AS total_prescriptions
FROM {db}.customers LEFT JOIN bought USING (customer_id) LEFT JOIN prescribed USING (customer_id)
