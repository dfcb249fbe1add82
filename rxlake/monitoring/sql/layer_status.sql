SELECT domain, layer, count(layer_rows.layer) AS row_count, max(stamp) AS last_update
FROM monitored_layers LEFT JOIN layer_rows USING (domain, layer) GROUP BY ALL
