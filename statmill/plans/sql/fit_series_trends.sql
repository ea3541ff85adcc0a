SELECT series_id, count(*) AS n_values,
       CASE WHEN count(*) > 1 THEN round(regr_slope(value, time), 9) END AS slope,
       CASE WHEN count(*) > 1 THEN round(regr_intercept(value, time), 9) END AS intercept,
       CASE WHEN count(DISTINCT value) > 1 THEN round(regr_r2(value, time), 9) END AS r2
FROM (SELECT *, tick / 4 - 2000 AS time FROM quarter_values)
GROUP BY series_id
