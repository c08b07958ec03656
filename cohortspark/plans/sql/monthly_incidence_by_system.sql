-- uses: incident_conditions
WITH labelled AS (
    SELECT *, min(date_incidence) OVER (PARTITION BY syn_pt_id, organ_system) AS first_in_system
    FROM incident_conditions
    LEFT JOIN system_crosswalk USING (ccsr_category)
), monthly AS (
    SELECT organ_system, year_incidence, month_incidence, count(*) AS conditions,
           count(DISTINCT syn_pt_id) AS patients,
           count(DISTINCT syn_pt_id) FILTER (date_incidence = first_in_system) AS new_patients
    FROM labelled
    GROUP BY ALL
)
SELECT *,
       sum(new_patients) OVER (PARTITION BY organ_system
                               ORDER BY year_incidence, month_incidence)::BIGINT
           AS cumulative_patients
FROM monthly
