-- uses: patient_rows
SELECT table_name, site, count(*) AS row_count, count(DISTINCT patid) AS patient_count,
       1::BIGINT AS site_count
FROM patient_rows
GROUP BY table_name, site
UNION ALL
SELECT table_name, NULL, count(site), count(DISTINCT site || '_' || patid), count(DISTINCT site)
FROM (VALUES ('demographic'), ('encounter'), ('diagnosis'), ('lab_result_cm'), ('prescribing'),
             ('immunization'), ('death')) AS every_table(table_name)
LEFT JOIN patient_rows USING (table_name)
GROUP BY table_name
