WITH judged AS (
    SELECT flight_id,
           qc_score = 100 AS is_perfect,
           imu_nulls + gyro_nulls > 0 AS has_nulls,
           gx_std IS NULL OR emi_max IS NULL AS is_unmeasured,
           distinct_samples < 10 AS is_padded
    FROM {{window_metrics}}
)
SELECT flight_id,
       count(*) FILTER (is_perfect) AS perfect,
       count(*) FILTER (is_perfect AND has_nulls) AS with_nulls,
       count(*) FILTER (is_perfect AND is_unmeasured) AS unmeasured,
       count(*) FILTER (is_perfect AND is_padded) AS padded,
       count(*) FILTER (is_perfect AND (has_nulls OR is_unmeasured OR is_padded)) AS suspect
FROM judged
GROUP BY ALL
