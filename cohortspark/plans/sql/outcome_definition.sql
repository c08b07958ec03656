SELECT icd_10_cm_code_clean AS i10_code, pasc AS ccsr_category, pasc_name_simple,
       organ_system, color
FROM pasc_definition
LEFT JOIN system_crosswalk ON system_crosswalk.ccsr_category = pasc
WHERE selected_stringent = 1
