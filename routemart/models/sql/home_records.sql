-- Primary change log rows of the home market, with closed ends, real dates and their surrogate key.
SELECT * REPLACE (coalesce(__end_date, DATE '2099-12-31') AS __end_date),
    userid || strftime(__start_date, '|%Y%m%d|') || coalesce(strftime(__end_date, '%Y%m%d'), '20991231') AS sid,
    if(regexp_full_match(createdate, '\d{8}') AND createdate NOT LIKE '0000%', try_strptime(createdate, '%Y%m%d')::DATE, NULL) AS create_date,
    if(regexp_full_match(changedate, '\d{8}') AND changedate NOT LIKE '0000%', try_strptime(changedate, '%Y%m%d')::DATE, NULL) AS change_date
FROM user_changelog
WHERE primaryindicator = '1' AND country = 'VN'
