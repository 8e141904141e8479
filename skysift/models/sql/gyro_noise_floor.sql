WITH RECURSIVE noise AS (
    SELECT flight_id, stddev_pop(gx) AS level
    FROM telemetry
    WHERE timestamp IS NOT NULL AND isfinite(gx)
    GROUP BY flight_id, floor(timestamp / 100)
    HAVING count(*) >= 5
), clipping AS (
    SELECT flight_id, count(*) AS windows, list(level) AS levels, 0 AS rounds FROM noise GROUP BY 1
    UNION ALL
    SELECT flight_id, windows, [level FOR level IN levels IF level <= top], rounds + 1
    FROM (SELECT *, list_avg(levels) + 3 * list_stddev_pop(levels) + 1e-9 AS top FROM clipping)
    WHERE list_max(levels) > top
)
SELECT flight_id, windows, len(levels) AS kept, rounds,
       list_avg(levels) AS noise_floor, list_stddev_pop(levels) AS noise_spread
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY flight_id)
