SELECT flight_id, window_start, window_end, count, ax_std, ay_std, az_std, gx_std, gy_std, gz_std,
       emi_max, emi_avg, rssi_max, qc_missing_ok, qc_noise_ok, qc_emi_ok, qc_score
FROM {{window_metrics}}
