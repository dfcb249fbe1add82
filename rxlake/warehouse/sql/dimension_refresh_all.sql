SELECT entity, extract_date,
    count(*) FILTER (change = 'new') AS new_ids, count(*) FILTER (change = 'changed') AS changed_ids,
    count(*) FILTER (change = 'removed') AS removed_ids, count(*) FILTER (change = 'unchanged') AS unchanged_ids,
    new_ids + removed_ids + 2 * changed_ids AS affected_rows
FROM extract_changes GROUP BY entity, extract_date
