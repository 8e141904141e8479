WITH calls AS (
    SELECT flight_id, window_start, qc_score,
           CASE WHEN count(*) FILTER (qc_score < 100) OVER (flight ROWS 2 PRECEDING) = 3
                THEN 'raised'
                WHEN count(*) FILTER (qc_score = 100) OVER (flight ROWS 4 PRECEDING) = 5
                THEN 'cleared'
           END AS transition
    FROM {{window_metrics}}
    WINDOW flight AS (PARTITION BY flight_id ORDER BY window_ms)
)
SELECT flight_id, window_start, transition, qc_score
FROM calls
WHERE transition IS NOT NULL
QUALIFY transition != lag(transition, 1, 'cleared')
    OVER (PARTITION BY flight_id ORDER BY window_start)
