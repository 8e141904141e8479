WITH headings AS (
    SELECT flight_id, yaw,
           time_bucket(INTERVAL 100 MILLISECOND, epoch_ms(timestamp)) AS window_start,
           yaw - min(yaw) OVER (PARTITION BY flight_id, window_start) AS difference
    FROM telemetry
    WHERE timestamp IS NOT NULL AND isfinite(yaw)
)
SELECT flight_id, window_start,
       stddev_pop(yaw) AS yaw_jitter,
       stddev_pop(difference - 360 * floor((difference + 180) / 360)) AS heading_jitter,
       yaw_jitter > 2.5 AND heading_jitter <= 2.5 AS false_alarm
FROM headings
GROUP BY flight_id, window_start
