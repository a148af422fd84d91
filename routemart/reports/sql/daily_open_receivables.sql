SELECT vendor_code, d_date, count(*) AS open_lines, coalesce(sum(nsr), 0)::DECIMAL(28, 2) AS open_nsr,
    coalesce(sum(nsr) FILTER (age <= 7), 0)::DECIMAL(28, 2) AS nsr_0_7,
    coalesce(sum(nsr) FILTER (age BETWEEN 8 AND 30), 0)::DECIMAL(28, 2) AS nsr_8_30,
    coalesce(sum(nsr) FILTER (age > 30), 0)::DECIMAL(28, 2) AS nsr_over_30,
    max(age)::INT AS oldest_days
FROM (
    SELECT vendor_code, d_date, nsr, d_date - invoice_date AS age
    FROM sales_latest_lines
    JOIN dim_date ON d_date >= invoice_date AND d_date < coalesce(settle_date, DATE 'infinity')
    WHERE vendor_code IS NOT NULL)
GROUP BY ALL
