-- Views with a session id from the shopping channels, of any load.
SELECT *, request_tm::DATE AS request_dt
FROM page_views
WHERE session_id IS NOT NULL AND bs IN ('1', '13', '8', '311210')
