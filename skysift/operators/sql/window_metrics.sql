-- Everything that is measured per flight and 100 ms window. A NaN reading makes a spread NaN.
WITH measured AS (
    SELECT flight_id,
           timestamp - (timestamp % 100 + 100) % 100 AS window_ms,
           count(*) AS count,
           CASE WHEN bool_and(isfinite(COLUMNS('^([ag][xyz]|roll|pitch|yaw|cmd_.*)$'))) IS FALSE
                THEN 'NaN'::DOUBLE
                ELSE stddev_pop(IF(isfinite(COLUMNS('^([ag][xyz]|roll|pitch|yaw|cmd_.*)$')),
                                   COLUMNS('^([ag][xyz]|roll|pitch|yaw|cmd_.*)$'), NULL))
           END AS '\1_std',
           max(emi_noise) AS emi_max,
           avg(emi_noise) AS emi_avg,
           max(rssi) AS rssi_max,
           count(*) - count(ax + ay + az) AS imu_nulls,
           count(*) - count(gx + gy + gz) AS gyro_nulls,
           count(DISTINCT (timestamp, seq)) AS distinct_samples
    FROM telemetry
    WHERE timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       epoch_ms(window_ms) AS window_start,
       epoch_ms(window_ms + 100) AS window_end,
       (count >= 10)::INT AS qc_missing_ok,
       (gx_std IS NULL OR gx_std < 80)::INT AS qc_noise_ok,
       (emi_max IS NULL OR emi_max < 0.8)::INT AS qc_emi_ok,
       40 * qc_missing_ok + 30 * qc_noise_ok + 30 * qc_emi_ok AS qc_score,
       roll_std > 2.5 OR pitch_std > 2.5 OR yaw_std > 2.5 AS perf_anomaly,
       emi_max > 0.8 AS emi_spike
FROM measured
