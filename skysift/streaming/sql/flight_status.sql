SELECT flight_id,
       count(*) OVER flight AS samples,
       min(timestamp) OVER flight AS first_ms,
       timestamp AS last_ms, seq AS last_seq, rssi AS last_rssi,
       max(emi_noise) OVER flight AS emi_peak
FROM telemetry
WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW flight AS (PARTITION BY flight_id)
QUALIFY row_number() OVER (
    flight ORDER BY timestamp DESC, seq DESC NULLS LAST, rssi DESC NULLS LAST
) = 1
