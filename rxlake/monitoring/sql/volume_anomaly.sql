SELECT domain, layer, sample_date, row_count, if(len(before) >= 3, list_avg(before), NULL) AS baseline,
    CASE WHEN baseline > 0 AND 5 * row_count * len(before) <= list_sum(before) THEN 'CRITICAL'
         WHEN baseline > 0 AND 2 * row_count * len(before) <= list_sum(before) THEN 'WARNING' END AS severity
FROM (
    SELECT *, list(row_count) OVER (
        PARTITION BY domain, layer ORDER BY sample_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS before
    FROM daily_volumes WHERE layer <> 'quarantine')
