SELECT site, dx, count(*) AS rows_estimate,
       sum(count(*)) OVER (PARTITION BY site)::BIGINT AS site_rows
FROM diagnosis
ANTI JOIN pasc_definition ON icd_10_cm_code_clean = dx
WHERE dx IS NOT NULL
GROUP BY site, dx
QUALIFY rows_estimate * 200 >= site_rows
