SELECT partition_no, offset_no,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN fields.timestamp IS NULL THEN 'missing_timestamp'
            WHEN fields.seq IS NULL THEN 'missing_seq'
            WHEN fields.flight_id IS NULL THEN 'missing_flight_id'
            ELSE 'valid'
       END AS status
FROM {{decoded_broker_messages}}
