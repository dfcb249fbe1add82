SELECT unnest(generate_series(TIMESTAMPTZ '2025-10-02', TIMESTAMPTZ '2026-04-01', INTERVAL 1 DAY)) AS check_time
