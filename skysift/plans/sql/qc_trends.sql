SELECT flight_id,
       time_bucket(INTERVAL 1 HOUR, window_start) AS hour_bucket,
       avg(qc_score) AS qc_avg_hour
FROM {{window_metrics}}
GROUP BY ALL
