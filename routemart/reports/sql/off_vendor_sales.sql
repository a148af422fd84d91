SELECT year, month, vendorid AS assigned_vendor, vendor_code AS selling_vendor,
    count(DISTINCT customer_code) AS customers, count(DISTINCT (customer_code, order_no)) AS order_count,
    sum(quantity)::BIGINT AS quantity, sum(nsr)::DECIMAL(28, 2) AS nsr
FROM sales_as_ordered WHERE vendorid <> vendor_code GROUP BY ALL
