WITH rejected AS (
    SELECT partition_no, offset_no,
           coalesce(doc ->> 'flight_id', doc ->> 'drone_id') AS flight_id,
           [IF(t SIMILAR TO '-?\d+', TRY_CAST(t AS BIGINT), NULL)
            FOR t IN [coalesce(doc ->> 'timestamp', doc ->> 'timestamp_ms'), doc ->> 'seq']] AS i
    FROM {{decoded_broker_messages}}
    WHERE fields.timestamp IS NULL OR fields.seq IS NULL OR fields.flight_id IS NULL
)
SELECT partition_no, offset_no, flight_id, i[1] AS timestamp, i[2] AS seq,
       flight_id IS NOT NULL AND list_count(i) = 2 AS recovered
FROM rejected
