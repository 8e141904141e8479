SELECT time_bucket(INTERVAL 10 MINUTE, window_end) AS win_start,
       win_start + INTERVAL 10 MINUTE AS win_end,
       flight_id,
       count(*) AS windows,
       avg(qc_score) AS qc_avg,
       max(emi_max) AS emi_peak,
       avg(ax_std) AS ax_std_avg,
       avg(gx_std) AS gx_std_avg
FROM {{window_metrics}}
GROUP BY win_start, flight_id
