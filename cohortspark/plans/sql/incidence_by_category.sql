-- uses: outcome_categories, distinct_events, incident_conditions
WITH earlier AS (
    SELECT ccsr_category, count(DISTINCT syn_pt_id) AS had_it
    FROM distinct_events
    WHERE days_from_index <= -8
    GROUP BY ccsr_category
), later AS (
    SELECT ccsr_category, count(*) AS got_it, median(days_incidence) AS median_onset_days
    FROM incident_conditions
    GROUP BY ccsr_category
)
SELECT ccsr_category, organ_system, color, coalesce(had_it, 0) AS preexisting,
       cohort_size - preexisting AS at_risk, coalesce(got_it, 0) AS incident,
       incident / nullif(at_risk, 0) AS incidence, median_onset_days
FROM (SELECT *, (SELECT count(*) FROM covid_index_event) AS cohort_size FROM outcome_categories)
LEFT JOIN system_crosswalk USING (ccsr_category)
LEFT JOIN earlier USING (ccsr_category)
LEFT JOIN later USING (ccsr_category)
