SELECT flight_id, count(*) AS windows, avg(qc_score) AS qc_avg, max(emi_max) AS emi_peak
FROM {{window_metrics}}
GROUP BY ALL
