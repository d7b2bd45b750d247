-- Per landing month: lines, lines landed 30 or more days after their order date, largest delay.
SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS landing_month,
       count(*) AS lines,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date >= 30) AS late_lines,
       max(CAST(loaded_at AS DATE) - order_date) AS max_days_late
FROM order_lines
GROUP BY 1
