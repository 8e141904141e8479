SELECT flight_id, window_start, window_end, count AS sample_count,
       imu_nulls, gyro_nulls, gx_std, emi_max,
       count >= 10 AS ok_min_samples,
       imu_nulls + gyro_nulls = 0 AS ok_no_nulls,
       gx_std < 80 AS ok_noise,
       emi_max < 0.8 AS ok_emi
FROM {{window_metrics}}
