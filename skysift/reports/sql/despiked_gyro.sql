WITH points AS (
    SELECT flight_id, timestamp, max(gx) AS gx
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(gx)
    GROUP BY ALL
), filtered AS (
    SELECT *,
           median(gx) OVER (PARTITION BY flight_id ORDER BY timestamp
                            RANGE BETWEEN 50 PRECEDING AND 50 FOLLOWING) AS middle,
           abs(gx - middle) > 500 AS glitch
    FROM points
)
SELECT flight_id,
       time_bucket(INTERVAL 100 MILLISECOND, epoch_ms(timestamp)) AS window_start,
       count(*) AS points,
       count(*) FILTER (glitch) AS glitches,
       stddev_pop(gx) AS gx_std_raw,
       stddev_pop(IF(glitch, middle, gx)) AS gx_std_clean,
       gx_std_raw >= 80 AND gx_std_clean < 80 AS rescued
FROM filtered
GROUP BY flight_id, window_start
