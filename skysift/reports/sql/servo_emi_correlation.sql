WITH jitters AS (
    SELECT {flight_id: flight_id, channel: unnest(['cmd_ail', 'cmd_elev', 'cmd_rud'])} AS key,
           emi_avg, unnest([cmd_ail_std, cmd_elev_std, cmd_rud_std]) AS jitter
    FROM {{window_metrics}}
), series AS (
    SELECT key, IF(isfinite(emi_avg), emi_avg, NULL) AS x, IF(isfinite(jitter), jitter, NULL) AS y
    FROM jitters
)
SELECT key.*, pairs, mean_y AS jitter_avg, corr, slope FROM {{series_correlations}}
