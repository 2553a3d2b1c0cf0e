SELECT period,
       arg_max_null(unemployment_rate, published_at) AS unemployment_rate,
       arg_max_null(gas_price, published_at) AS gas_price,
       arg_max_null(exchange_rate, published_at) AS exchange_rate,
       arg_max_null(cpi, published_at) AS cpi,
       max(published_at) AS published_at,
       count(*) AS revisions
FROM indicators
GROUP BY period
