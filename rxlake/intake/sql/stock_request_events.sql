WITH accepted AS (
    SELECT *, route[7:] AS kind,
        strftime(received_at, '%Y-%m-%dT%H:%M:%S') || replace(strftime(received_at, '.%f+00:00'), '.000000', '') AS iso,
        'local:' || kind || ':' || if(kind = 'sold', sale_id, product_id || ':' || batch_number) || ':' || iso AS name,
        sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(name)) AS digest
    FROM ledger_entries WHERE outcome = 'accepted'
)
SELECT request_id,
    (digest[:12] || '5' || digest[14:16] || hex(('0x' || digest[17])::INT % 4 + 8) || digest[18:32])::UUID::VARCHAR
        AS event_id,
    upper(route) AS event_type, iso AS event_time, coalesce(operator_name, 'webapp') AS producer,
    product_id, warehouse_id, batch_number, if(kind = 'adjusted', NULL, expiry_date) AS expiry_date,
    delta AS quantity_delta, if(kind = 'received', supplier_id, NULL) AS supplier_id,
    if(kind = 'sold', sale_id, NULL) AS sale_id, if(kind = 'adjusted', reason, NULL) AS reason
FROM accepted
