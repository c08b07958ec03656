-- uses: covid_index_event, incident_conditions
WITH endings AS (
    SELECT syn_pt_id, days_incidence AS followup_days, 'pasc' AS end_reason, 1 AS precedence
    FROM incident_conditions
    UNION ALL
    SELECT syn_pt_id, death_date - index_date, 'death', 2
    FROM death d
    JOIN covid_index_event ON syn_pt_id = d.site || '_' || d.patid AND death_date >= index_date
    UNION ALL
    SELECT syn_pt_id, least(180, DATE '2022-07-30' - index_date), 'censored', 3
    FROM covid_index_event
)
SELECT syn_pt_id, index_date, followup_days::INT AS followup_days, end_reason
FROM endings
JOIN covid_index_event USING (syn_pt_id)
QUALIFY row_number() OVER (PARTITION BY syn_pt_id ORDER BY followup_days, precedence) = 1
