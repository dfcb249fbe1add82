SELECT date_trunc('month', sale_timestamp)::DATE AS sale_month, hsn_code, tax_percentage_at_sale, count(*) AS line_count,
    sum(line_total)::DECIMAL(22, 2) AS taxable_amount,
    round(taxable_amount * tax_percentage_at_sale * 0.01, 2)::DECIMAL(22, 2) AS tax_amount
FROM invoice_lines LEFT JOIN current_products USING (product_id)
WHERE invoice_status = 'completed' GROUP BY sale_month, hsn_code, tax_percentage_at_sale
