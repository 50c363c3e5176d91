-- The ten business questions in Spark SQL, over the stored star schema.
-- A "name:" comment names the answer of the statement that follows it.

-- name: limit_stats
SELECT round(avg(limit_budget), 2) AS promedio_limite,
       round(min(limit_budget), 2) AS minimo_limite,
       round(max(limit_budget), 2) AS maximo_limite,
       round(stddev_pop(limit_budget), 2) AS desviacion_estandar
FROM dim_accounts;

-- name: multi_account_customers
WITH holders AS (SELECT count(*) AS held FROM dim_accounts GROUP BY customer_id)
SELECT count_if(held > 1) AS clientes_con_mas_de_una_cuenta
FROM holders;

-- name: month_activity
-- The date key is YYYYMMDD, so the month needs no join.
SELECT round(avg(amount), 2) AS promedio_monto_junio, count(*) AS numero_transacciones_junio
FROM fact_transactions
WHERE date_id DIV 100 % 100 = 6;

-- name: widest_range_account
-- All facts of a business account point at one dimension row, so they can be reduced before the join.
WITH ranges AS (
    SELECT account_id AS id_account_unique, max(amount) - min(amount) AS amount_range
    FROM fact_transactions
    GROUP BY account_id
)
SELECT id_account, amount_range
FROM ranges JOIN dim_accounts USING (id_account_unique)
ORDER BY amount_range DESC, id_account
LIMIT 1;

-- name: product_mix_accounts
SELECT count_if(array_size(products) = 3 AND array_contains(products, 'Commodity'))
           AS cuentas_con_tres_productos_y_commodity
FROM dim_accounts;

-- name: top_seller
WITH leader AS (
    SELECT customer_id AS id_customer, count(*) AS sell_count
    FROM fact_transactions
    WHERE transaction_code = 'sell'
    GROUP BY customer_id
    ORDER BY sell_count DESC, id_customer
    LIMIT 1
)
SELECT name_customer, sell_count
FROM leader JOIN dim_customers USING (id_customer);

-- name: top_average_buyer
WITH leader AS (
    SELECT customer_id AS id_customer, count(*) AS buy_count, avg(coalesce(total, amount)) AS mean_value
    FROM fact_transactions
    WHERE transaction_code = 'buy'
    GROUP BY customer_id
    HAVING buy_count BETWEEN 10 AND 20
    ORDER BY mean_value DESC, id_customer
    LIMIT 1
)
SELECT username, buy_count, mean_value
FROM leader JOIN dim_customers USING (id_customer);

-- name: buy_sell_average
SELECT round(avg(amount) FILTER (WHERE transaction_code = 'buy'), 2) AS promedio_compra,
       round(avg(amount) FILTER (WHERE transaction_code = 'sell'), 2) AS promedio_venta
FROM fact_transactions;

-- name: tier_benefits
SELECT DISTINCT explode(benefits) AS beneficios_gold
FROM dim_customers
WHERE tier = 'Gold'
ORDER BY ALL;

-- name: buyers_by_age_band
WITH buyers AS (
    SELECT DISTINCT customer_id AS id_customer
    FROM fact_transactions
    WHERE transaction_code = 'buy'
      AND symbol_id = (SELECT id_symbol FROM dim_symbol WHERE name_symbol = 'amzn')
),
ages AS (
    -- Completed decades on 2025-05-16, from the difference of two YYYYMMDD numbers.
    SELECT (20250516 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) DIV 100000 AS decade
    FROM dim_customers LEFT SEMI JOIN buyers USING (id_customer)
)
SELECT CASE WHEN decade >= 8 THEN '[80+]'
            WHEN decade >= 1 THEN format_string('[%1$d0-%1$d9]', decade)
            ELSE 'UNKNOWN' END AS rango_etario,
       count(*) AS cantidad_clientes
FROM ages
GROUP BY ALL
ORDER BY ALL;
