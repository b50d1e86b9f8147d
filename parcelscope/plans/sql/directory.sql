SELECT office, branch, district, district_name, variants FROM (
    SELECT office, branch, district, district_name,
           count(*) OVER (PARTITION BY office) AS variants,
           row_number() OVER (
               PARTITION BY office
               ORDER BY branch ASC NULLS LAST, district ASC NULLS LAST, district_name ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT office, branch, district, district_name FROM offices))
WHERE rn = 1
