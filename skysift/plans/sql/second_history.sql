SELECT window_start::DATE AS event_day,
       flight_id,
       date_trunc('second', window_start) AS second_start,
       count(*) AS windows,
       sum(count)::BIGINT AS samples,
       avg(qc_score) AS qc_avg,
       min(qc_score) AS qc_min,
       max(emi_max) AS emi_peak
FROM {{window_metrics}}
GROUP BY ALL
