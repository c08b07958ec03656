-- The site and patient number of every row in every patient table.
SELECT 'demographic' AS table_name, site, patid FROM demographic
UNION ALL SELECT 'encounter', site, patid FROM encounter
UNION ALL SELECT 'diagnosis', site, patid FROM diagnosis
UNION ALL SELECT 'lab_result_cm', site, patid FROM lab_result_cm
UNION ALL SELECT 'prescribing', site, patid FROM prescribing
UNION ALL SELECT 'immunization', site, patid FROM immunization
UNION ALL SELECT 'death', site, patid FROM death
