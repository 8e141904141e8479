WITH placed AS (
    SELECT w.*, aircraft_id, site,
           row_number() OVER (PARTITION BY w.flight_id) = 1 AS stands_for_flight,
           avg(qc_score) OVER (PARTITION BY w.flight_id) AS flight_mean
    FROM {{window_metrics}} w LEFT JOIN {{current_log_entries}} USING (flight_id)
)
SELECT scope,
       IF(scope = 'aircraft', aircraft_id, NULL) AS aircraft_id,
       IF(scope = 'site', site, NULL) AS site,
       count(*) FILTER (stands_for_flight) AS flights,
       count(*) AS windows,
       avg(qc_score) AS qc_avg,
       avg(flight_mean) FILTER (stands_for_flight) AS flight_qc_avg,
       count(*) FILTER (emi_spike) / count(*) AS spike_rate
FROM (SELECT *, unnest(['aircraft', 'site', 'fleet']) AS scope FROM placed)
GROUP BY 1, 2, 3
