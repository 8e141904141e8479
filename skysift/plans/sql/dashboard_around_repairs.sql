WITH arrivals AS (
    SELECT flight_id, timestamp, gx, emi_noise,
           timestamp - (timestamp % 100 + 100) % 100 + 100 AS end_ms,
           epoch_us(ingest_ts) // 86400000000 AS arrival_day
    FROM telemetry
), days AS (
    SELECT arrival_day AS day,
           max(max(timestamp)) OVER (ORDER BY arrival_day) - 2000 AS limit_ms,
           max(max(timestamp)) OVER earlier - 2000 AS earlier_limit_ms,
           arrival_day = max(arrival_day) OVER () AS is_last
    FROM arrivals
    GROUP BY arrival_day
    WINDOW earlier AS (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), closed AS (
    SELECT day, repaired, flight_id, max(emi_noise) AS emi_max,
           40 * (count(*) >= 10)::INT
           + 30 * (bool_and(isfinite(gx)) AND stddev_pop(IF(isfinite(gx), gx, NULL)) < 80
                   OR count(gx) = 0)::INT
           + 30 * (emi_max IS NULL OR emi_max < 0.8)::INT AS qc_score
    FROM days, arrivals, (VALUES (false), (true)) states(repaired)
    WHERE arrival_day <= day AND end_ms IS NOT NULL AND (is_last OR end_ms <= limit_ms)
      AND (repaired OR arrival_day < day OR (end_ms <= earlier_limit_ms) IS NOT TRUE)
    GROUP BY day, repaired, flight_id, end_ms
)
SELECT DATE '1970-01-01' + day::INT AS ingest_day, flight_id,
       count(*) FILTER (NOT repaired) AS windows_before,
       avg(qc_score) FILTER (NOT repaired) AS qc_avg_before,
       count(*) FILTER (repaired) AS windows,
       avg(qc_score) FILTER (repaired) AS qc_avg,
       max(emi_max) FILTER (repaired) AS emi_peak
FROM closed
GROUP BY day, flight_id
