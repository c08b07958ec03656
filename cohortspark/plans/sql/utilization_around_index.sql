-- uses: patient_outcome
WITH visits AS (
    SELECT DISTINCT syn_pt_id, pasc_yn, admit_date,
           floor((admit_date - index_date) / 30)::INT AS period_no,
           CASE WHEN enc_type IN ('IP', 'EI') THEN 'inpatient'
                WHEN enc_type IN ('AV', 'ED', 'TH', 'OA') THEN 'outpatient'
                ELSE 'other'
           END AS care_setting
    FROM encounter
    JOIN patient_outcome ON syn_pt_id = site || '_' || patid
    WHERE admit_date <= DATE '2022-07-30' AND admit_date - index_date BETWEEN -180 AND 179
)
SELECT pasc_yn, period_no, care_setting, count(*) AS visit_days,
       count(DISTINCT syn_pt_id) AS patients, 100 * count(*) / size AS visit_days_per_100
FROM visits
JOIN (SELECT pasc_yn, count(*) AS size FROM patient_outcome GROUP BY pasc_yn) USING (pasc_yn)
GROUP BY pasc_yn, period_no, care_setting, size
