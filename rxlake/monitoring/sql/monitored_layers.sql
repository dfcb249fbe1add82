SELECT domain, unnest(['bronze', 'silver', 'quarantine', 'staging', 'fact']) AS layer
FROM (VALUES ('inventory'), ('procurement'), ('sales')) domains(domain)
UNION ALL SELECT 'inventory', 'snapshot'
