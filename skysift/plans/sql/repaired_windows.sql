WITH punctual AS (
    SELECT * FROM telemetry WHERE epoch_us(ingest_ts) <= (timestamp + 2000) * 1000
), first_stored AS (
    WITH telemetry AS (SELECT * FROM punctual) SELECT * FROM {{window_metrics}}
)
SELECT w.flight_id, w.window_start, w.count, w.qc_score, f.qc_score AS score_before,
       CASE WHEN f.count IS NULL THEN 'inserted'
            WHEN f.count < w.count THEN 'updated' ELSE 'kept' END
           AS action
FROM {{window_metrics}} w
LEFT JOIN first_stored f
    ON w.flight_id IS NOT DISTINCT FROM f.flight_id AND w.window_ms = f.window_ms
