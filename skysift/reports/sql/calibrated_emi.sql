WITH readings AS (
    SELECT flight_id, aircraft_id, timestamp, emi_noise
    FROM telemetry LEFT JOIN {{current_log_entries}} USING (flight_id)
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(emi_noise)
), winners AS (
    SELECT * FROM emi_calibrations
    QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY aircraft_id, valid_from)
), levels AS (
    SELECT r.*, calibration_id, coalesce(gain, 1) * emi_noise + coalesce(bias, 0) AS level
    FROM readings r
    ASOF LEFT JOIN winners c
        ON r.aircraft_id = c.aircraft_id AND timestamp * 1000 >= epoch_us(valid_from)
)
SELECT flight_id,
       count(*) AS samples,
       count(calibration_id) AS calibrated,
       max(emi_noise) AS emi_peak_raw,
       max(level) AS emi_peak,
       count(DISTINCT floor(timestamp / 100)) FILTER (emi_noise > 0.8) AS spikes_raw,
       count(DISTINCT floor(timestamp / 100)) FILTER (level > 0.8) AS spikes
FROM levels
GROUP BY ALL
