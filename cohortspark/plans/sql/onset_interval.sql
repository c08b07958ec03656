-- uses: incident_conditions, onset_intervals
SELECT syn_pt_id, ccsr_category, days_incidence, interval_label AS onset_interval
FROM incident_conditions
JOIN onset_intervals ON days_incidence BETWEEN first_day AND last_day
