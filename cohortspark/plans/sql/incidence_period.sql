-- uses: incident_conditions
SELECT year_incidence, month_incidence, count(*) AS conditions,
       count(DISTINCT syn_pt_id) AS patients
FROM incident_conditions
GROUP BY ALL
