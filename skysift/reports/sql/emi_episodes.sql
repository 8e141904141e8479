WITH spikes AS (
    SELECT *,
           window_ms - 100 * row_number() OVER (PARTITION BY flight_id ORDER BY window_ms)
               AS episode
    FROM {{window_metrics}}
    WHERE emi_spike
)
SELECT flight_id,
       min(window_start) AS episode_start,
       max(window_end) AS episode_end,
       count(*) AS windows,
       max(emi_max) AS emi_peak,
       count(*) FILTER (perf_anomaly) AS anomaly_windows
FROM spikes
GROUP BY flight_id, episode
