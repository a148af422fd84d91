SELECT DISTINCT * FROM sku_group
