WITH shaken AS (
    SELECT *, list_max([j FOR j IN [roll_std, pitch_std] IF isfinite(j)]) AS shake
    FROM {{window_metrics}}
)
SELECT flight_id,
       (row_number() OVER (PARTITION BY flight_id ORDER BY round(shake, 9) DESC, window_ms))::INT
           AS place,
       window_start, shake, emi_avg
FROM shaken
WHERE shake IS NOT NULL
QUALIFY place <= 5
