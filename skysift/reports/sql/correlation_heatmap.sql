WITH series AS (
    SELECT {flight_id: flight_id, axis: unnest(['roll', 'pitch', 'yaw'])} AS key,
           emi_avg AS x, unnest([roll_std, pitch_std, yaw_std]) AS y
    FROM {{window_metrics}}
)
SELECT key.*, pairs, corr FROM {{series_correlations}}
