-- uses: patient_outcome
SELECT syn_pt_id, pasc_yn,
       coalesce(max(index_date - admit_date) FILTER (admit_date <= index_date - 8), 0)::INT
           AS lookback_days,
       count(DISTINCT admit_date) FILTER (admit_date <= index_date - 8) AS baseline_visits,
       count(DISTINCT admit_date) FILTER (admit_date - index_date BETWEEN 31 AND 180)
           AS followup_visits,
       baseline_visits > 0 AND followup_visits > 0 AS is_observed
FROM patient_outcome
LEFT JOIN encounter
    ON syn_pt_id = site || '_' || patid
    AND admit_date BETWEEN DATE '1900-01-02' AND DATE '2022-07-30'
GROUP BY syn_pt_id, pasc_yn
