WITH deliveries AS (
    SELECT delivery,
           (SELECT max(timestamp) FROM telemetry WHERE timestamp < epoch_ms(until)) - 2000 AS limit_ms
    FROM (VALUES (1, TIMESTAMP '2025-03-06'), (2, TIMESTAMP '2025-03-08'), (3, NULL)) d(delivery, until)
)
SELECT delivery, flight_id, count(*) AS windows, avg(qc_score) AS qc_avg,
       count(DISTINCT time_bucket(INTERVAL 1 HOUR, window_start)) AS trend_hours,
       count(*) AS jitter_windows,
       IF(delivery = 3, count(*), NULL) AS summary_windows
FROM deliveries JOIN {{window_metrics}} ON delivery = 3 OR window_ms + 100 <= limit_ms
GROUP BY delivery, flight_id
