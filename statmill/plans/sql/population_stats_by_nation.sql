SELECT url, count(population) AS n_values, avg(population) AS mean_population,
       stddev_samp(population) AS stddev_population
FROM (SELECT DISTINCT url FROM api_responses)
LEFT JOIN (
    SELECT url, population
    FROM call_records SEMI JOIN kept_calls USING (response_id)
    WHERE year BETWEEN 2013 AND 2018
) USING (url)
GROUP BY url
