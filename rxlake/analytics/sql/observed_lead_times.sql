-- The lead time forecast without the prediction.
SELECT po_id, supplier_id, if(po_status = 'RECEIVED', actual_lead_time_days, NULL) AS actual_days
FROM po_lifecycle WHERE created_at >= '2026-02-01'
