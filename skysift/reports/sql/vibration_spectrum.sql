WITH points AS (
    SELECT flight_id,
           date_trunc('second', epoch_ms(timestamp)) AS second_start,
           (timestamp - epoch_ms(second_start)) / 1000 AS t,
           max(az) AS az
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(az)
    GROUP BY flight_id, timestamp
), centred AS (
    SELECT *, az - avg(az) OVER w AS d
    FROM points
    WINDOW w AS (PARTITION BY flight_id, second_start)
    QUALIFY count(*) OVER w >= 90 AND min(az) OVER w < max(az) OVER w
), amplitudes AS (
    SELECT flight_id, second_start, count(*) AS points, hz::INT AS peak_hz,
           2 / count(*) * sqrt(sum(d * cos(2 * pi() * hz * t)) ** 2
                               + sum(d * sin(2 * pi() * hz * t)) ** 2) AS peak_amplitude
    FROM (SELECT *, unnest(range(5, 46)) AS hz FROM centred)
    GROUP BY ALL
)
SELECT * FROM amplitudes
QUALIFY row_number() OVER (
    PARTITION BY flight_id, second_start ORDER BY round(peak_amplitude, 9) DESC, peak_hz
) = 1
