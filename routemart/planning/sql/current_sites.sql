-- Trading versions that cover the run date and have usable coordinates, with their unit vector.
SELECT *, [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
           sin(radians(latitude))] AS direction
FROM home_records
WHERE isactive = '1' AND DATE '2021-04-01' BETWEEN __start_date AND __end_date
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
