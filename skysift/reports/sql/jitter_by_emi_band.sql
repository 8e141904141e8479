WITH bands AS (
    SELECT least(9, greatest(0, floor(emi_max * 10)))::INT AS emi_band,
           count(*) AS windows,
           count(DISTINCT [flight_id]) AS flights,
           count(*) FILTER (perf_anomaly) / count(*) AS anomaly_rate,
           list(roll_std ORDER BY roll_std) FILTER (isfinite(roll_std)) AS jitters
    FROM {{window_metrics}}
    WHERE isfinite(emi_max)
    GROUP BY ALL
)
SELECT * EXCLUDE (jitters),
       jitters[ceil(0.5 * len(jitters))::BIGINT] AS roll_jitter_p50,
       jitters[ceil(0.95 * len(jitters))::BIGINT] AS roll_jitter_p95
FROM bands
