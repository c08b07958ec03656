-- uses: incident_conditions, distinct_events
SELECT syn_pt_id, ccsr_category, days_incidence, max(days_from_index) AS days_last_seen,
       count(*) AS diagnosis_days, bool_or(admit_date >= date_incidence + 28) AS is_confirmed
FROM incident_conditions
JOIN distinct_events USING (syn_pt_id, ccsr_category)
WHERE days_from_index BETWEEN 31 AND 180
GROUP BY syn_pt_id, ccsr_category, days_incidence
