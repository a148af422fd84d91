SELECT code AS ranking_code, code_name AS ranking_name
FROM code_lists WHERE list_name = 'customer_ranking' GROUP BY ALL
