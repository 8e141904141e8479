SELECT fields.*, epoch_ms(fields.timestamp) AS event_ts FROM {{decoded_broker_messages}}
