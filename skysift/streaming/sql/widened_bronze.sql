SELECT partition_no, sequence_no, fields.flight_id, fields.timestamp, fields.seq, fields.emi_noise,
       IF(enqueued_ts >= '2025-03-08 00:00:00+00', altitude, NULL) AS altitude,
       IF(enqueued_ts >= '2025-03-08 00:00:00+00', airspeed, NULL) AS airspeed
FROM {{decoded_hub_events}}
