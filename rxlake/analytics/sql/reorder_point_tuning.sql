WITH lead_times AS (
    SELECT *, DATE '2025-10-01' + unnest(range(183 - lead_time_days))::INT AS start
    FROM governing_policies WHERE lead_time_days BETWEEN 1 AND 182
), totals AS (
    SELECT l.product_id, l.warehouse_id, lead_time_days, reorder_point, start, coalesce(sum(quantity), 0) AS total
    FROM lead_times l LEFT JOIN created_sales s ON s.product_id = l.product_id AND s.warehouse_id = l.warehouse_id
        AND event_date >= start AND event_date < start + lead_time_days
    GROUP BY ALL
)
SELECT product_id, warehouse_id, lead_time_days, reorder_point, count(*)::INT AS window_count,
    (count(*) FILTER (total > reorder_point))::INT AS short_windows,
    list_sort(list(total))[(95 * count(*) + 99) // 100]::BIGINT AS suggested_reorder_point
FROM totals GROUP BY ALL
