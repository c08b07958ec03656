-- uses: outcome_definition, lab_indications, incident_conditions
WITH spellings AS (
    SELECT dx, upper(trim(dx, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS bare,
           if(length(bare) > 3 AND '.' NOT IN bare, bare[:3] || '.' || bare[4:], bare) AS dotted,
           if(regexp_full_match(dotted, '[A-Z0-9][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?'), dotted, dx)
               AS code
    FROM (SELECT dx FROM diagnosis UNION SELECT i10_code FROM outcome_definition)
), respelled AS (
    SELECT site || '_' || patid AS syn_pt_id, admit_date, enc_type, code
    FROM diagnosis
    JOIN spellings USING (dx)
    WHERE admit_date <= DATE '2022-07-30'
), respelled_definition AS (
    SELECT code, ccsr_category FROM outcome_definition JOIN spellings ON dx = i10_code
), signs AS (
    SELECT syn_pt_id, admit_date AS sign_date, enc_type, enc_type IN ('IP', 'EI') AS suffices
    FROM respelled
    WHERE code = 'U07.1'
    UNION ALL
    SELECT syn_pt_id, index_date, NULL, true FROM lab_indications WHERE index_result = 'positive'
), cohort AS (
    SELECT syn_pt_id, min(sign_date) AS index_date
    FROM signs
    WHERE sign_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
    GROUP BY syn_pt_id
    HAVING bool_or(suffices)
        OR count(DISTINCT sign_date) FILTER (enc_type IN ('AV', 'ED', 'TH', 'OA')) > 1
), lenient AS (
    SELECT syn_pt_id, ccsr_category, min(admit_date - index_date)::INT AS new_days,
           min(admit_date) AS new_date
    FROM respelled
    JOIN cohort USING (syn_pt_id)
    JOIN respelled_definition USING (code)
    WHERE ccsr_category IS NOT NULL
      AND (admit_date - index_date <= -8 OR admit_date - index_date BETWEEN 31 AND 180)
    GROUP BY syn_pt_id, ccsr_category
    HAVING new_days > 0
)
SELECT syn_pt_id, ccsr_category,
       CASE WHEN days_incidence IS NULL THEN 'insert' WHEN new_days IS NULL THEN 'delete'
            ELSE 'update'
       END AS change_type,
       days_incidence AS old_days, date_incidence AS old_date, new_days, new_date
FROM incident_conditions
FULL JOIN lenient USING (syn_pt_id, ccsr_category)
WHERE days_incidence IS DISTINCT FROM new_days OR date_incidence IS DISTINCT FROM new_date
