SELECT flight_id, qc_score, count(*) AS windows FROM {{window_metrics}} GROUP BY ALL
