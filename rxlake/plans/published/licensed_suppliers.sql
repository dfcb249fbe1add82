SELECT *, datediff(license_expiry_date, {today}) AS days_until_expiry,
    CASE WHEN days_until_expiry < 0 THEN 'EXPIRED' WHEN days_until_expiry <= 30 THEN 'CRITICAL'
         WHEN days_until_expiry <= 90 THEN 'WARNING' ELSE 'VALID' END AS license_status
FROM {db}.suppliers WHERE status = 'active'
