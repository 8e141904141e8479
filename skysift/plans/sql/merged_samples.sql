WITH sides AS (
    SELECT timestamp, seq, flight_id, side,
           max(COLUMNS(* EXCLUDE (timestamp, seq, flight_id, side)))
    FROM (
        SELECT fields.*, 'stream' AS side FROM {{decoded_broker_messages}}
        UNION ALL
        SELECT *, 'file' FROM {{csv_file_samples}}
    )
    WHERE timestamp IS NOT NULL AND seq IS NOT NULL AND flight_id IS NOT NULL
    GROUP BY ALL
)
SELECT timestamp, seq, flight_id,
       arg_max(COLUMNS(* EXCLUDE (timestamp, seq, flight_id, side)), side),
       IF(count(*) = 2, 'both', max(side)) AS origin
FROM sides
GROUP BY ALL
