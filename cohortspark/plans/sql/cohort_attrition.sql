-- uses: indication_table, study_window, patient_outcome
SELECT site,
       count(DISTINCT syn_pt_id) AS any_indication,
       count(DISTINCT syn_pt_id) FILTER (is_in_period) AS in_period,
       count(DISTINCT syn_pt_id) FILTER (pasc_yn IS NOT NULL) AS qualified,
       count(DISTINCT syn_pt_id) FILTER (pasc_yn IS NOT NULL AND is_known) AS with_demographics,
       count(DISTINCT syn_pt_id) FILTER (pasc_yn = 1 AND is_known) AS with_pasc
FROM (
    SELECT site, syn_pt_id, pasc_yn,
           syn_pt_id IN (SELECT syn_pt_id FROM study_window) AS is_in_period,
           syn_pt_id IN (SELECT d.site || '_' || d.patid FROM demographic d) AS is_known
    FROM indication_table
    LEFT JOIN patient_outcome USING (syn_pt_id)
    WHERE syn_pt_id IS NOT NULL)
GROUP BY ROLLUP (site)
