WITH copies AS (
    SELECT *, (ax, ay, az, gx, gy, gz, mx, my, mz, roll, pitch, yaw,
               cmd_ail, cmd_elev, cmd_rud, rssi, emi_noise) AS readings
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL
)
SELECT * EXCLUDE (readings),
       count(*) OVER same AS copies,
       count(DISTINCT readings) OVER same AS versions
FROM copies
WINDOW same AS (PARTITION BY flight_id, timestamp, seq)
QUALIFY row_number() OVER (same ORDER BY ingest_ts, readings) = 1
