SELECT table_name, flight_id, count(*) AS row_count
FROM (
    SELECT unnest(['qc_windowed', 'features']) AS table_name, flight_id FROM {{window_metrics}}
    UNION ALL
    SELECT 'qc_flight_summary', flight_id FROM {{quality_summary}}
)
GROUP BY ALL
