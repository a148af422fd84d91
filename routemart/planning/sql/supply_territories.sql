WITH RECURSIVE supplied AS (
    SELECT DISTINCT routeid, vendorid FROM home_records
    WHERE is_customer = '1' AND isactive = '1' AND routeid IN (SELECT route_id FROM org_chart)
        AND vendorid IN (SELECT userid FROM home_records WHERE is_vendor = '1')
), links AS (
    SELECT 'route' AS node_type, routeid AS code, 'vendor' AS other_type, vendorid AS other FROM supplied
    UNION ALL
    SELECT 'vendor', vendorid, 'route', routeid FROM supplied
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.node_type, r.code, l.other_type, l.other
    FROM reached r JOIN links l ON l.node_type = r.other_type AND l.code = r.other
)
SELECT node_type, code, min(other) FILTER (other_type = 'route') AS territory,
    count(*) FILTER (other_type = 'route') AS routes, count(*) FILTER (other_type = 'vendor') AS vendors
FROM reached GROUP BY ALL
