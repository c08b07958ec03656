-- uses: incident_conditions
SELECT syn_pt_id, ccsr_category, days_incidence, date_incidence FROM incident_conditions
