SELECT flight_id, channel,
       count(*) AS samples,
       count(*) FILTER (v IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(v)) AS nonfinite_count,
       min(v) FILTER (isfinite(v)) AS min_value,
       max(v) FILTER (isfinite(v)) AS max_value,
       quantile_disc(v, 0.5) FILTER (isfinite(v)) AS median_value,
       stddev_pop(v) FILTER (isfinite(v)) AS std_value
FROM telemetry
UNPIVOT INCLUDE NULLS (v FOR channel IN (
    ax, ay, az, gx, gy, gz, mx, my, mz,
    roll, pitch, yaw, cmd_ail, cmd_elev, cmd_rud, rssi, emi_noise
))
GROUP BY ALL
