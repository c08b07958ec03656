-- uses: covid_index_event
WITH daily AS (
    SELECT syn_pt_id, lab_loinc, result_date, index_date, max(result_num) AS measured
    FROM lab_result_cm l
    JOIN covid_index_event ON syn_pt_id = l.site || '_' || l.patid
    WHERE isfinite(result_num) AND result_date <= DATE '2022-07-30'
    GROUP BY ALL
), baselines AS (
    SELECT syn_pt_id, lab_loinc, max(result_date) AS baseline_date,
           arg_max(measured, result_date) AS baseline_value
    FROM daily
    WHERE result_date <= index_date - 8
    GROUP BY ALL
), followups AS (
    SELECT syn_pt_id, lab_loinc, min(result_date) AS followup_date,
           arg_min(measured, result_date) AS followup_value
    FROM daily
    WHERE result_date - index_date BETWEEN 31 AND 180
    GROUP BY ALL
)
SELECT *, followup_value - baseline_value AS value_change
FROM baselines
JOIN followups USING (syn_pt_id, lab_loinc)
