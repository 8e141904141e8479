WITH w AS (SELECT * FROM {{window_metrics}} WHERE flight_id IS NOT NULL)
SELECT s.flight_id, s.window_start AS spike_start, a.window_start AS anomaly_start,
       a.window_ms - s.window_ms AS delay_ms
FROM (SELECT * FROM w WHERE emi_spike) s
LEFT JOIN (SELECT * FROM w WHERE perf_anomaly) a
    ON a.flight_id = s.flight_id AND a.window_ms BETWEEN s.window_ms AND s.window_ms + 500
