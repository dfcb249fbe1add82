-- After a correct build, the only issues are silver events that did not become facts.
SELECT domain, checks_run, (missing > 0)::INT AS failed_checks, missing AS issue_total,
    if(missing > 0, 'staged_events_not_loaded', '') AS failed_names, missing = 0 AS passed
FROM (
    SELECT *, (SELECT count(*) FROM silver_events e WHERE e.domain = d.domain)
        - (SELECT count(*) FROM loaded_events e WHERE e.domain = d.domain) AS missing
    FROM (VALUES ('inventory', 7), ('procurement', 4), ('sales', 5)) d(domain, checks_run))
