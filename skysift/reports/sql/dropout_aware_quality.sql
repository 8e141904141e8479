WITH silences AS (
    SELECT flight_id, qc_score,
           lead(window_ms) OVER (PARTITION BY flight_id ORDER BY window_ms) - window_ms - 100 AS ms,
           IF(ms BETWEEN 100 AND 10000, ms, 0) AS dropout_ms
    FROM {{window_metrics}}
)
SELECT flight_id,
       count(*) AS windows,
       count(*) FILTER (dropout_ms > 0) AS dropouts,
       sum(dropout_ms // 100)::BIGINT AS empty_windows,
       max(dropout_ms) AS longest_dropout_ms,
       avg(qc_score) AS qc_avg,
       sum(qc_score) / (windows + empty_windows) AS qc_avg_strict
FROM silences
GROUP BY flight_id
