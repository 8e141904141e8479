SELECT (row_number() OVER (ORDER BY qc_avg, windows DESC, flight_id))::INT AS place, *
FROM {{flight_summary}}
WHERE flight_id IS NOT NULL AND windows >= 10
QUALIFY place <= 20
