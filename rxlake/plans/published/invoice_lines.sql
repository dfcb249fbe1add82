SELECT * EXCEPT (line_items, place, line), place + 1 AS line_no, line.*
FROM {db}.invoices LATERAL VIEW posexplode(arrays_zip(
    line_items.sale_item_id, line_items.product_id, line_items.quantity_sold, line_items.mrp_at_sale,
    line_items.price_per_unit_at_sale, line_items.line_total)) AS place, line
