SELECT flight_id, epoch_ms(window_ms - back) AS span_start,
       count(*) AS windows, avg(qc_score) AS qc_avg, min(qc_score) AS qc_min
FROM (SELECT *, unnest(range(0, 1000, 100)) AS back FROM {{window_metrics}})
GROUP BY ALL
