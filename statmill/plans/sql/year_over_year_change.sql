SELECT now.series_id, now.year, now.quarter, now.value, ago.value AS previous_value,
       100 * (now.value - ago.value) / nullif(abs(ago.value), 0) AS change_pct,
       CASE WHEN lag(now.tick, 3) OVER in_time = now.tick - 3
            THEN round(sum(now.value) OVER (in_time ROWS 3 PRECEDING), 6) END AS trailing_total
FROM quarter_values AS now
LEFT JOIN quarter_values AS ago ON ago.series_id = now.series_id AND ago.tick = now.tick - 4
WINDOW in_time AS (PARTITION BY now.series_id ORDER BY now.tick)
