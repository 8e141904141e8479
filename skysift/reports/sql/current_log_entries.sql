SELECT * FROM flight_log QUALIFY entry_id = max(entry_id) OVER (PARTITION BY flight_id)
