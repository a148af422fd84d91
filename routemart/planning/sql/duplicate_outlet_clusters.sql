WITH RECURSIVE shops AS (
    SELECT userid, direction, trim(regexp_replace(lower(nfc_normalize(username)), ' +', ' ', 'g'), ' ') AS name
    FROM current_sites WHERE is_customer = '1'
), links AS (
    SELECT DISTINCT a.userid AS one, b.userid AS other
    FROM shops a JOIN shops b ON a.name = b.name AND a.userid <> b.userid
    WHERE a.name <> '' AND 2 * 6371000 * asin(least(list_distance(a.direction, b.direction) / 2, 1)) <= 50
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS customer_code, min(other) AS cluster_code, count(*) AS cluster_size FROM reached GROUP BY one
