-- Cleaned listings and mean unit price per district and listing month (ISO or day/month/year dates).
SELECT district,
       CAST(date_trunc('month', coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%Y'))) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS listings,
       avg(price_per_m2) AS mean_price_per_m2
FROM cleaned
GROUP BY 1, 2
