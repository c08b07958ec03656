-- uses: age_bands
-- Every demographic row with its codes, their labels and its age on 2023-03-01.
WITH labelled AS (
    SELECT site, site || '_' || patid AS syn_pt_id, birth_date, loaded_at,
           d.sex AS sex_code, d.race AS race_code, d.hispanic AS hispanic_code,
           (DATE '2023-03-01' - birth_date) / 365.2425::DOUBLE AS age_as_of_today,
           CASE WHEN d.sex = 'F' THEN 'Female'
                WHEN d.sex = 'M' THEN 'Male'
                WHEN d.sex IN ('A', 'NI', 'UN', 'OT') THEN 'Other/Missing/Unknown'
                ELSE d.sex
           END AS sex,
           CASE WHEN d.race IN ('01', '1') THEN 'American Indian or Alaska Native'
                WHEN d.race IN ('02', '2') THEN 'Asian'
                WHEN d.race IN ('03', '3') THEN 'Black or African American'
                WHEN d.race IN ('04', '4') THEN 'Native Hawaiian or Other Pacific Islander'
                WHEN d.race IN ('05', '5') THEN 'White'
                WHEN d.race IN ('06', '6') THEN 'Multiple race'
                WHEN d.race IN ('07', '7') THEN 'Refuse to answer'
                WHEN d.race = 'NI' THEN 'No race information'
                WHEN d.race IN ('0', 'UN') THEN 'Unknown'
                WHEN d.race = 'OT' THEN 'Other'
                ELSE d.race
           END AS race,
           CASE d.hispanic
                WHEN 'Y' THEN 'Hispanic'
                WHEN 'N' THEN 'Not hispanic'
                WHEN 'R' THEN 'Refuse to answer'
                WHEN 'NI' THEN 'No ethnicity information'
                WHEN 'UN' THEN 'Unknown'
                WHEN 'OT' THEN 'Other'
                ELSE d.hispanic
           END AS hispanic
    FROM demographic d
)
SELECT labelled.*, coalesce(age_band, 'unknown') AS age_as_of_today_group,
       CASE WHEN hispanic = 'Not hispanic' AND race = 'White' THEN 'Non-Hispanic white'
            WHEN hispanic = 'Not hispanic' AND race = 'Black or African American'
                THEN 'Non-Hispanic black'
            WHEN hispanic = 'Hispanic' THEN 'Hispanic'
            WHEN hispanic = 'Not hispanic' AND race = 'Asian' THEN 'Non-hispanic Asian'
            WHEN hispanic = 'Other'
                 OR race IN ('Native Hawaiian or Other Pacific Islander',
                             'American Indian or Alaska Native', 'Other', 'Multiple race')
                THEN 'Other'
            WHEN hispanic IN ('Unknown', 'Refuse to answer', '', 'No ethnicity information')
                 OR race IN ('Unknown', 'Refuse to answer', '', 'No race information')
                THEN 'Missing/Unknown'
            ELSE 'ISSUE WITH RACE OR ETHNICITY COLUMN'
       END AS race_ethnicity
FROM labelled
LEFT JOIN age_bands ON round_even(age_as_of_today, 0) BETWEEN youngest AND oldest
