WITH payloads AS (
    SELECT partition_no, sequence_no, enqueued_ts, TRY(decode(body)) AS text FROM hub_messages
)
SELECT * FROM {{decoded_payloads}}
