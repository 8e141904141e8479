WITH telemetry AS (SELECT fields.* FROM {{decoded_broker_messages}})
SELECT flight_id,
       count(*) AS windows,
       avg(qc_score) AS qc_avg,
       max(emi_max) AS emi_peak,
       count(DISTINCT time_bucket(INTERVAL 1 HOUR, window_start)) AS trend_hours,
       max(roll_std) AS roll_jitter_peak
FROM {{window_metrics}}
GROUP BY ALL
