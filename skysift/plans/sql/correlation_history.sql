WITH w AS (SELECT *, window_start::DATE AS day FROM {{window_metrics}}),
so_far AS (
    SELECT d.flight_id, d.day AS refresh_day, emi_avg AS x,
           unnest(['roll', 'pitch', 'yaw']) AS axis, unnest([roll_std, pitch_std, yaw_std]) AS y
    FROM (SELECT DISTINCT flight_id, day FROM w) d
    JOIN w ON w.flight_id IS NOT DISTINCT FROM d.flight_id AND w.day <= d.day
), series AS (SELECT {flight_id: flight_id, day: refresh_day, axis: axis} AS key, x, y FROM so_far)
SELECT key.flight_id, key.day AS refresh_day, max(size) AS windows,
       any_value(corr) FILTER (key.axis = 'roll') AS corr_emi_roll,
       any_value(corr) FILTER (key.axis = 'pitch') AS corr_emi_pitch,
       any_value(corr) FILTER (key.axis = 'yaw') AS corr_emi_yaw
FROM {{series_correlations}}
GROUP BY ALL
