-- Cases are counted in ten-thousandths, so that whole numbers do the rounding.
WITH customers AS (
    SELECT customer_code_sid, max(region_code) AS region_code, max(sub_channel_code) AS sub_channel_code
    FROM dim_customer GROUP BY ALL
), products AS (
    SELECT product_code_sid, max(product_brand_group_name) AS product_brand_group_name,
        max(product_brand_name) AS product_brand_name,
        nullif(if(regexp_full_match(max(packsize), '[0-9]{1,6}'), max(packsize), '0')::INT, 0) AS ml,
        nullif(if(regexp_full_match(max(bottle_convert), '[0-9]{1,6}'), max(bottle_convert), '0')::INT, 0) AS per_case
    FROM dim_product GROUP BY ALL
)
SELECT year, month, area_code, region_code, channel_group_code, channel_code,
    product_brand_group_name, product_brand_name,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(quantity) FILTER (is_gift = '1'), 0)::BIGINT AS gift_quantity,
    (coalesce(sum(sign(quantity) * ((abs(quantity::HUGEINT) * 20000 + per_case) // (2 * per_case))), 0)
        ::DECIMAL(33) * 0.0001)::DECIMAL(38, 4) AS cases,
    (coalesce(sum(quantity::HUGEINT * ml), 0)::DECIMAL(34) * 0.001)::DECIMAL(38, 3) AS litres,
    coalesce(sum(nsr), 0)::DECIMAL(28, 2) AS nsr
FROM sales_star_publish
JOIN dim_date ON d_date = order_date
LEFT JOIN customers USING (customer_code_sid)
LEFT JOIN products USING (product_code_sid)
LEFT JOIN (SELECT region_code, max(area_code) AS area_code FROM dim_region GROUP BY ALL)
    USING (region_code)
LEFT JOIN (SELECT sub_channel_code, max(channel_code) AS channel_code FROM dim_subchannel GROUP BY ALL)
    USING (sub_channel_code)
LEFT JOIN (SELECT channel_code, max(channel_group_code) AS channel_group_code FROM dim_channel GROUP BY ALL)
    USING (channel_code)
GROUP BY ALL
