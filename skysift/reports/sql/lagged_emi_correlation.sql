WITH w AS (SELECT * FROM {{window_metrics}}),
series AS (
    SELECT {flight_id: a.flight_id, lag_ms: lag_ms::INT} AS key, a.emi_avg AS x, b.roll_std AS y
    FROM (SELECT *, unnest(range(-500, 1001, 100)) AS lag_ms FROM w) a
    JOIN w b ON b.flight_id IS NOT DISTINCT FROM a.flight_id AND b.window_ms = a.window_ms + lag_ms
    WHERE isfinite(a.emi_avg) AND isfinite(b.roll_std)
)
SELECT key.*, pairs, corr FROM {{series_correlations}}
