WITH fields AS (
    SELECT line_no, string_split(line, ',') AS f FROM zip_lines
)
SELECT line_no,
       f[1] AS postcode,
       CAST(f[2] AS DOUBLE) AS lat,
       CAST(f[3] AS DOUBLE) AS lon,
       f[4] AS city,
       f[5] AS state_name,
       f[6] AS post_id
FROM fields
WHERE len(f) >= 6
  AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
