SELECT flight_id, window_start,
       max(IF(emi_spike, window_start, NULL)) OVER (PARTITION BY flight_id ORDER BY window_ms)
           AS spike_start,
       window_ms - epoch_ms(spike_start) AS since_spike_ms,
       (since_spike_ms <= 500) IS TRUE AS emi_related
FROM {{window_metrics}}
QUALIFY perf_anomaly
