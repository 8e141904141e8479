SELECT flight_id,
       count(*) AS windows,
       count(*) FILTER (count >= 10) / count(*) AS complete_rate,
       count(*) FILTER (gx_std >= 80) / count(*) AS noisy_rate,
       count(*) FILTER (emi_max >= 0.8) / count(*) AS emi_rate
FROM {{window_metrics}}
GROUP BY ALL
