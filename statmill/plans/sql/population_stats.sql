SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM home_records
WHERE year BETWEEN 2013 AND 2018
