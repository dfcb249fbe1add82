SELECT * EXCLUDE (expiry_date, last_received_at) FROM lot_ledger
