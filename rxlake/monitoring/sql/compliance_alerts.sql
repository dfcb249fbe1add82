(SELECT 'compliance:supplier_license_' || lower(license_status) AS alert_id,
     if(license_status = 'WARNING', 'WARNING', 'CRITICAL') AS severity, count(*) AS affected
 FROM licensed_suppliers WHERE license_status <> 'VALID' GROUP BY license_status ORDER BY min(days_until_expiry) LIMIT 1)
UNION ALL
SELECT 'compliance:controlled_substance_no_prescription', 'CRITICAL', count(*)
FROM prescription_violations HAVING count(*) > 0
