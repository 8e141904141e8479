SELECT flight_id, window_start, count, qc_score, perf_anomaly, emi_spike FROM {{window_metrics}}
