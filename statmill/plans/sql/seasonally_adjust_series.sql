WITH trends AS (
    SELECT now.series_id, now.year, now.quarter, now.value,
           CASE WHEN count(*) = 5
                THEN sum(near.value / CASE abs(near.tick - now.tick) WHEN 2 THEN 8 ELSE 4 END)
           END AS smooth
    FROM quarter_values AS now
    JOIN quarter_values AS near
      ON near.series_id = now.series_id AND near.tick BETWEEN now.tick - 2 AND now.tick + 2
    GROUP BY now.series_id, now.year, now.quarter, now.value
), seasons AS (
    SELECT series_id, quarter,
           CASE WHEN count(effect) OVER series = 4 THEN effect - avg(effect) OVER series END AS season
    FROM (SELECT series_id, quarter, avg(value - smooth) AS effect FROM trends GROUP BY ALL)
    WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, year, quarter, value,
       CASE WHEN abs(smooth) <= 1e-9 THEN 0 ELSE smooth END AS trend,
       CASE WHEN abs(season) <= 1e-9 THEN 0 ELSE season END AS seasonal,
       CASE WHEN abs(value - season) <= 1e-9 THEN 0 ELSE value - season END AS adjusted
FROM trends JOIN seasons USING (series_id, quarter)
