SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
        AS geo_level,
    country, city, count(*) AS customers, count(*) FILTER (total_orders > 0) AS buyers,
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders, sum(total_revenue) AS total_revenue
FROM gold_customer_revenue GROUP BY ROLLUP (country, city)
