SELECT *, (adjustments_z > 2 OR return_rate_z > 2) IS TRUE AS flagged
FROM (
    SELECT *,
        CASE WHEN count(DISTINCT stock_adjustments_made) OVER peers > 1 THEN round(
            (stock_adjustments_made - avg(stock_adjustments_made) OVER peers)
                / stddev_samp(stock_adjustments_made) OVER peers, 6) END AS adjustments_z,
        CASE WHEN count(DISTINCT return_rate) OVER peers > 1 THEN round(
            (return_rate - avg(return_rate) OVER peers) / stddev_samp(return_rate) OVER peers, 6) END AS return_rate_z
    FROM (
        SELECT user_id, user_role, stock_adjustments_made,
            returns_processed / nullif(completed_sales + returns_processed, 0) AS return_rate
        FROM staff_performance)
    WINDOW peers AS (PARTITION BY user_role))
