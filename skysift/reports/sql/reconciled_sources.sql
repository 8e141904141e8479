WITH delivered AS (
    SELECT fields.flight_id, fields.timestamp, fields.seq, 'broker' AS source
    FROM {{decoded_broker_messages}}
    UNION SELECT fields.flight_id, fields.timestamp, fields.seq, 'hub' FROM {{decoded_hub_events}}
    UNION SELECT flight_id, timestamp, seq, 'csv' FROM {{csv_file_samples}}
    UNION SELECT flight_id, timestamp, seq, 'json' FROM {{json_file_samples}}
), known AS (
    SELECT flight_id, list(source) AS sources
    FROM delivered
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL
    GROUP BY flight_id, timestamp, seq
)
SELECT flight_id,
       count(*) AS samples,
       count(*) FILTER ('broker' IN sources) AS in_broker,
       count(*) FILTER ('hub' IN sources) AS in_hub,
       count(*) FILTER ('csv' IN sources) AS in_csv,
       count(*) FILTER ('json' IN sources) AS in_json,
       count(*) FILTER (len(sources) = 1) AS in_one_only
FROM known
GROUP BY ALL
