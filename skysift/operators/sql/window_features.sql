SELECT flight_id, window_start, window_end,
       roll_std AS roll_jitter, pitch_std AS pitch_jitter, yaw_std AS yaw_jitter,
       cmd_ail_std AS ail_jitter, cmd_elev_std AS elev_jitter, cmd_rud_std AS rud_jitter,
       emi_max, emi_avg, perf_anomaly, emi_spike
FROM {{window_metrics}}
