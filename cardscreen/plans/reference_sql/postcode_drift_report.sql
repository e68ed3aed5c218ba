WITH fields AS (
    SELECT line_no, string_split(line, ',') AS f FROM zip_lines
),
valid AS (
    SELECT line_no, f[1] AS postcode, CAST(f[2] AS DOUBLE) AS lat, CAST(f[3] AS DOUBLE) AS lon
    FROM fields
    WHERE len(f) >= 6
      AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
),
moved AS (
    SELECT postcode,
           count(*) AS n_lines,
           min(line_no) AS first_line_no,
           max(line_no) AS last_line_no,
           arg_min(lat, line_no) AS lat1, arg_min(lon, line_no) AS lon1,
           arg_max(lat, line_no) AS lat2, arg_max(lon, line_no) AS lon2
    FROM valid
    GROUP BY postcode
    HAVING count(*) > 1
)
SELECT postcode, n_lines, first_line_no, last_line_no,
       degrees(acos(greatest(-1.0, least(1.0,
           sin(radians(lat1)) * sin(radians(lat2)) + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2))
       )))) * 60 * 1.1515 * 1.609344 AS km_moved
FROM moved
