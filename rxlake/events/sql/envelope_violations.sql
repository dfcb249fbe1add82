-- Every record with what its envelope, short of the event type's value, breaks of the producers' contract.
SELECT *, nullif(concat_ws(',',
    if(event_id <> '', NULL, 'missing_event_id'),
    if(event_type <> '', NULL, 'missing_event_type'),
    if(event_time_text <> '', NULL, 'missing_event_time'),
    if(producer <> '', NULL, 'missing_producer'),
    if(schema_version <> 0, NULL, 'missing_schema_version'),
    if(schema_version <> 1, 'unsupported_schema_version', NULL)
), '') AS envelope
FROM parsed_records
