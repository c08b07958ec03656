-- uses: patient_outcome, incident_conditions, align_to_index
WITH broad AS (
    SELECT syn_pt_id
    FROM align_to_index
    JOIN pasc_definition ON icd_10_cm_code_clean = dx
    WHERE pasc IS NOT NULL AND (days_from_index <= -8 OR days_from_index BETWEEN 31 AND 180)
    GROUP BY syn_pt_id, pasc
    HAVING min(days_from_index) > 0
), coded AS (
    SELECT syn_pt_id FROM align_to_index WHERE dx = 'U09.9' AND days_from_index BETWEEN 31 AND 180
), verdicts AS (
    SELECT site, pasc_yn = 1 AS by_status,
           syn_pt_id IN (SELECT syn_pt_id FROM incident_conditions) AS by_incidence,
           syn_pt_id IN (FROM broad) AS by_broad_definition,
           syn_pt_id IN (FROM coded) AS by_code
    FROM covid_index_event
    JOIN patient_outcome USING (syn_pt_id)
)
SELECT *, count(*) AS patients FROM verdicts GROUP BY ALL
