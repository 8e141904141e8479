-- Correlates x with y per key of a relation named "series".
WITH paired AS (
    SELECT *, x IS NOT NULL AND y IS NOT NULL AS paired, isfinite(x) AND isfinite(y) AS usable
    FROM series
)
SELECT key,
       count(*) AS size,
       count(*) FILTER (paired) AS pairs,
       avg(y) FILTER (paired) AS mean_y,
       max(x) FILTER (usable) - min(x) FILTER (usable) > 1e-9
           AND max(y) FILTER (usable) - min(y) FILTER (usable) > 1e-9 AS varies,
       CASE WHEN bool_or(paired AND NOT usable) THEN 'NaN'::DOUBLE
            WHEN varies THEN corr(y, x) FILTER (usable)
       END AS corr,
       CASE WHEN varies THEN regr_slope(y, x) FILTER (usable) END AS slope
FROM paired
GROUP BY key
