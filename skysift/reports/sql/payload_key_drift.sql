WITH entries AS (
    SELECT make_timestamp(epoch_us(broker_ts))::DATE AS arrival_day,
           e.key AS key_name,
           arg_max(e.type, e.id) AS kind
    FROM {{decoded_broker_messages}} m, json_each(m.doc) e
    GROUP BY partition_no, offset_no, arrival_day, key_name
)
SELECT arrival_day, key_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind)
       END AS value_kind,
       count(*) AS messages,
       key_name IN ('timestamp', 'seq', 'flight_id', 'ax', 'ay', 'az', 'gx', 'gy', 'gz',
                    'mx', 'my', 'mz', 'roll', 'pitch', 'yaw', 'cmd_ail', 'cmd_elev', 'cmd_rud',
                    'rssi', 'emi_noise') AS in_schema
FROM entries
GROUP BY ALL
