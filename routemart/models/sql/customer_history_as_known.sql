-- A row is known from each export that has it after one that hasn't, until the next that hasn't.
WITH delivered AS (
    SELECT * FROM (SELECT export_date, is_deleted, unnest(m.user_changelog) FROM master_exports m)
    WHERE userid IS NOT NULL AND __start_date IS NOT NULL
), held AS (
    SELECT DISTINCT userid, export_date, struct_pack(
        customer_code_sid := userid || strftime(__start_date, '|%Y%m%d|')
            || coalesce(strftime(__end_date, '%Y%m%d'), '20991231'),
        customer_code := userid, customer_name := username, sub_channel_code := subchannel,
        ranking_code := ranking, region_code := region, country := country, street := street,
        suburb := suburb, city := city, house_number := housenumber, longitude := longitude,
        latitude := latitude, isactive := isactive,
        create_date := if(regexp_full_match(createdate, '\d{8}') AND createdate NOT LIKE '0000%',
            try_strptime(createdate, '%Y%m%d')::DATE, NULL),
        change_date := if(regexp_full_match(changedate, '\d{8}') AND changedate NOT LIKE '0000%',
            try_strptime(changedate, '%Y%m%d')::DATE, NULL),
        __is_active := __active, __start_date := __start_date,
        __end_date := coalesce(__end_date, DATE '2099-12-31')) AS version
    FROM delivered
    WHERE primaryindicator = '1' AND country = 'VN' AND is_customer = '1'
        AND is_deleted IS DISTINCT FROM '1'
), lacking AS (
    SELECT userid, d.export_date, version FROM held JOIN delivered d USING (userid)
    EXCEPT
    SELECT * FROM held
), ended AS (
    SELECT h.version, h.export_date, coalesce(min(l.export_date) - 1, DATE '2099-12-31') AS known_to
    FROM held h
    LEFT JOIN lacking l ON l.version IS NOT DISTINCT FROM h.version AND l.export_date > h.export_date
    GROUP BY ALL
)
SELECT unnest(version), known_from, known_to
FROM (SELECT version, min(export_date) AS known_from, known_to FROM ended GROUP BY ALL)
