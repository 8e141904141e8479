WITH correlations AS (
    SELECT flight_id,
           any_value(corr) FILTER (axis = 'roll') AS corr_emi_roll,
           any_value(corr) FILTER (axis = 'pitch') AS corr_emi_pitch,
           any_value(corr) FILTER (axis = 'yaw') AS corr_emi_yaw
    FROM {{correlation_heatmap}}
    GROUP BY ALL
), rates AS (
    SELECT flight_id, count(*) FILTER (emi_spike AND perf_anomaly) / count(*) AS p_anomaly_and_emi
    FROM {{window_metrics}}
    GROUP BY ALL
)
SELECT c.*, p_anomaly_and_emi
FROM correlations c JOIN rates r ON c.flight_id IS NOT DISTINCT FROM r.flight_id
