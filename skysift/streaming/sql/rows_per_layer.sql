SELECT flight_id,
       count(*) AS silver_rows,
       count(DISTINCT floor(timestamp / 100)) AS qc_windows,
       qc_windows AS feature_windows,
       count(timestamp) AS windowed_samples,
       count(DISTINCT floor((floor(timestamp / 100) + 1) / 6000)) AS summary_rows
FROM telemetry
GROUP BY flight_id
