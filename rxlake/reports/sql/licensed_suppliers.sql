-- The active suppliers with the state of their licence.
SELECT *, DATE '2026-04-01' AS checked_date, (license_expiry_date - checked_date)::INT AS days_until_expiry,
    CASE WHEN days_until_expiry < 0 THEN 'EXPIRED' WHEN days_until_expiry BETWEEN 0 AND 30 THEN 'CRITICAL'
         WHEN days_until_expiry BETWEEN 31 AND 90 THEN 'WARNING' ELSE 'VALID' END AS license_status
FROM current_suppliers WHERE status = 'active'
