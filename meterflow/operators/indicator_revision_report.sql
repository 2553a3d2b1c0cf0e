SELECT period,
       count(*) AS revisions,
       arg_max_null(unemployment_rate, published_at) - arg_min_null(unemployment_rate, published_at) AS unemployment_change,
       arg_max_null(gas_price, published_at) - arg_min_null(gas_price, published_at) AS gas_price_change,
       arg_max_null(exchange_rate, published_at) - arg_min_null(exchange_rate, published_at) AS exchange_change,
       arg_max_null(cpi, published_at) - arg_min_null(cpi, published_at) AS cpi_change
FROM indicators
GROUP BY period
HAVING count(*) >= 2
