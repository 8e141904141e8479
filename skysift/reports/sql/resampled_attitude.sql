WITH points AS (
    SELECT flight_id, timestamp AS t, roll, pitch, yaw
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(roll + pitch + yaw)
    QUALIFY row_number() OVER (PARTITION BY flight_id, timestamp ORDER BY roll, pitch, yaw) = 1
), spans AS (
    SELECT *, lead(points) OVER (PARTITION BY flight_id ORDER BY t) AS later FROM points
), between_points AS (
    SELECT *, unnest(range(t + 1, later.t)) AS grid_ms FROM spans WHERE later.t - t <= 100
), moved AS (
    SELECT *,
           (grid_ms - t) / (later.t - t) AS part,
           yaw + part * (later.yaw - yaw - 360 * floor((later.yaw - yaw + 180) / 360)) AS turned
    FROM between_points
    WHERE grid_ms % 10 = 0
)
SELECT flight_id, t AS grid_ms, roll, pitch, yaw, false AS interpolated FROM points WHERE t % 10 = 0
UNION ALL
SELECT flight_id, grid_ms, roll + part * (later.roll - roll), pitch + part * (later.pitch - pitch),
       (turned % 360 + 360) % 360, true
FROM moved
