SELECT domain, event_type, code AS reason, count(*) AS records,
    count(*) FILTER (code = quarantine_reasons) AS sole_reason_records,
    min(source_kafka_timestamp) AS first_seen, max(source_kafka_timestamp) AS last_seen
FROM (SELECT *, unnest(string_split(quarantine_reasons, ',')) AS code FROM quarantined_records)
GROUP BY domain, event_type, code
