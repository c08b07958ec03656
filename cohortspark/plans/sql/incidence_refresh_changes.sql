-- uses: earlier_incident_conditions, incident_conditions
SELECT syn_pt_id, ccsr_category,
       CASE WHEN old_days IS NULL THEN 'insert' WHEN days_incidence IS NULL THEN 'delete'
            ELSE 'update'
       END AS change_type,
       old_days, old_date, days_incidence AS new_days, date_incidence AS new_date
FROM earlier_incident_conditions
FULL JOIN incident_conditions USING (syn_pt_id, ccsr_category)
WHERE old_days IS DISTINCT FROM days_incidence OR old_date IS DISTINCT FROM date_incidence
