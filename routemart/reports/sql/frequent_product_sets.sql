WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_code, vendor_code, order_code) AS basket, sku_code
    FROM sales_data WHERE sku_code IS NOT NULL AND quantity_sold > 0 AND isgift = '0'
), total AS (
    SELECT max(basket) AS n FROM contents
), frequent AS (
    SELECT basket, sku_code, n, count(*) OVER (PARTITION BY sku_code) AS own
    FROM contents, total QUALIFY own >= 5 AND own * 500 >= n
), grown AS (
    SELECT basket, [sku_code] AS products, own AS baskets, own / n AS by_chance FROM frequent
    UNION ALL
    SELECT g.basket, list_append(products, sku_code), count(*) OVER (PARTITION BY products, sku_code) AS together,
        by_chance * own / n
    FROM grown g JOIN frequent f ON f.basket = g.basket AND sku_code > products[-1]
    WHERE len(products) < 4 QUALIFY together >= 5 AND together * 500 >= n
)
SELECT DISTINCT products, len(products)::INT AS set_size, baskets, baskets / n AS support, support / by_chance AS lift
FROM grown, total WHERE len(products) > 1
