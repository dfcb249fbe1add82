WITH early AS (
    SELECT * FROM parsed_records WHERE source_kafka_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY dedupe_rank = min(dedupe_rank) OVER (PARTITION BY domain, event_id)
), compared AS (
    SELECT f.domain, f.event_id, if(n.is_valid, 'changed', 'invalid') AS drift,
        coalesce(array_to_string(
            list_filter(map_keys(a.fields), lambda name: a.fields[name] IS DISTINCT FROM b.fields[name]), ','), '')
        AS changed_fields,
        f.event_type, f.event_time,
        coalesce(f.quantity_delta, f.quantity, f.ordered_quantity, f.received_quantity) AS loaded_quantity,
        coalesce(n.quantity_delta, n.quantity, n.ordered_quantity, n.received_quantity) AS newest_quantity,
        n.source_partition AS newest_partition, n.source_offset AS newest_offset,
        n.source_kafka_timestamp AS newest_broker_time
    FROM early f JOIN parsed_records n ON n.domain = f.domain AND n.event_id = f.event_id AND n.dedupe_rank = 1
    LEFT JOIN event_fields a ON a.text_key = f.domain || ':' || f.raw_event
    LEFT JOIN event_fields b ON b.text_key = f.domain || ':' || n.raw_event
    WHERE f.is_valid AND f.dedupe_rank > 1
        AND (f.domain <> 'inventory' OR f.event_id IN (SELECT event_id FROM mid_period_movements))
)
SELECT * FROM compared WHERE drift = 'invalid' OR changed_fields <> ''
