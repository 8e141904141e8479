WITH bins AS (
    SELECT flight_id, axis, floor(timestamp / 20)::BIGINT * 20 AS bin_ms,
           avg(command) FILTER (isfinite(command)) AS command,
           avg(rate) FILTER (isfinite(rate)) AS rate
    FROM (
        SELECT flight_id, timestamp, unnest(['roll', 'pitch', 'yaw']) AS axis,
               unnest([cmd_ail, cmd_elev, cmd_rud]) AS command, unnest([gx, gy, gz]) AS rate
        FROM telemetry
    )
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT {flight_id: a.flight_id, axis: a.axis, lag_ms: lag_ms::INT} AS key,
           a.command AS x, b.rate AS y
    FROM (SELECT *, unnest(range(0, 301, 20)) AS lag_ms FROM bins) a
    JOIN bins b ON b.flight_id = a.flight_id AND b.axis = a.axis AND b.bin_ms = a.bin_ms + lag_ms
)
SELECT key.*, pairs, corr
FROM {{series_correlations}}
WHERE pairs >= 30 AND varies
QUALIFY row_number() OVER (
    PARTITION BY key.flight_id, key.axis ORDER BY round(corr, 9) DESC, key.lag_ms
) = 1
