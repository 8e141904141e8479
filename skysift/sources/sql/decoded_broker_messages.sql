WITH payloads AS (
    SELECT partition_no, offset_no, broker_ts, TRY(decode(value)) AS text
    FROM broker_messages
    WHERE topic = 'flight-telemetry'
)
SELECT * FROM {{decoded_payloads}}
