WITH kept AS (
    SELECT DISTINCT ON (userid, __start_date) userid AS customer_code, __start_date AS changed_on, region,
        subchannel, ranking, routeid, vendorid, isactive
    FROM home_records WHERE is_customer = '1' AND __start_date <= __end_date
    ORDER BY __end_date DESC, region DESC NULLS LAST, subchannel DESC NULLS LAST, ranking DESC NULLS LAST,
        routeid DESC NULLS LAST, vendorid DESC NULLS LAST, isactive DESC NULLS LAST
), changes AS (
    SELECT *, lag(new_value) OVER history AS old_value, min(changed_on) OVER history AS first_start
    FROM kept UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (region, subchannel, ranking, routeid, vendorid, isactive))
    WINDOW history AS (PARTITION BY customer_code, attribute ORDER BY changed_on)
    QUALIFY changed_on > first_start AND old_value IS DISTINCT FROM new_value
)
SELECT customer_code, changed_on, attribute, old_value, new_value,
    (changed_on - lag(changed_on, 1, first_start) OVER (PARTITION BY customer_code, attribute ORDER BY changed_on))::INT
        AS days_held
FROM changes
