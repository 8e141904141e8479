WITH fields AS (
    SELECT flight_id,
           emi_noise > 0.8 AS high,
           sqrt(mx * mx + my * my + mz * mz) AS strength,
           median(strength) OVER (PARTITION BY flight_id) AS field_median
    FROM telemetry
    WHERE flight_id IS NOT NULL AND isfinite(mx + my + mz + emi_noise)
)
SELECT flight_id,
       count(*) AS samples,
       field_median,
       count(*) FILTER (high) AS high_samples,
       avg(abs(strength - field_median)) FILTER (high) AS stray_high,
       avg(abs(strength - field_median)) FILTER (NOT high) AS stray_low
FROM fields
GROUP BY ALL
