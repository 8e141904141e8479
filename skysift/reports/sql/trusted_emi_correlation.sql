WITH judged AS (
    SELECT flight_id,
           count >= 10 AND imu_nulls + gyro_nulls = 0 AND gx_std < 80
               AND isfinite(emi_avg) AND isfinite(roll_std) AS is_trusted,
           IF(is_trusted, emi_avg, NULL) AS x,
           IF(is_trusted, roll_std, NULL) AS y
    FROM {{window_metrics}}
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY flight_id ORDER BY round(x, 9))
               + (count(*) OVER (PARTITION BY flight_id, round(x, 9)) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY flight_id ORDER BY round(y, 9))
               + (count(*) OVER (PARTITION BY flight_id, round(y, 9)) - 1) / 2 AS y_rank
    FROM judged
), flights AS (
    SELECT flight_id,
           count(*) AS windows,
           count(x) AS trusted,
           max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 AS varies,
           IF(varies, corr(y, x), NULL) AS pearson,
           IF(varies, corr(y_rank, x_rank) FILTER (is_trusted), NULL) AS spearman
    FROM ranked
    GROUP BY flight_id
)
SELECT * EXCLUDE (varies) FROM flights
