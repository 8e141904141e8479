SELECT window_start, flight_id, emi_avg, roll_jitter, pitch_jitter, yaw_jitter
FROM {{window_features}}
