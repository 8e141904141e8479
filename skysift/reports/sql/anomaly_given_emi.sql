SELECT flight_id,
       count(*) AS windows,
       count(*) FILTER (emi_spike) AS spike_windows,
       count(*) FILTER (emi_spike AND perf_anomaly) AS both_windows,
       both_windows / nullif(spike_windows, 0) AS p_anomaly_given_emi,
       (count(*) FILTER (perf_anomaly) - both_windows) / nullif(windows - spike_windows, 0)
           AS p_anomaly_without_emi
FROM {{window_metrics}}
GROUP BY flight_id
