SELECT scope, count(size) AS n, avg(size) AS mean, stddev_samp(size) AS stddev, min(size) AS min_length,
       quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
       max(size) AS max_length
FROM (VALUES ('raw'), ('kept')) AS scopes (scope)
LEFT JOIN (SELECT length(an)::INT AS size, reason FROM $screened_games) ON scope = 'raw' OR reason IS NULL
GROUP BY scope
