-- uses: indication_table, dated_prescriptions
SELECT * FROM indication_table
UNION ALL
SELECT site, site || '_' || patid, admit_date, if(dx = 'U09.9', 'pasc', 'complications'), NULL, NULL
FROM diagnosis
WHERE dx IN ('J12.82', 'M35.81', 'U09.9')
UNION ALL
SELECT site, syn_pt_id, rx_start_date, 'remdesivir', NULL, NULL
FROM dated_prescriptions
WHERE rxnorm_cui IN ('9900101', '9900102') AND rx_start_date >= DATE '2020-03-01'
