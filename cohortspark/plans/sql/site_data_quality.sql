-- uses: dated_prescriptions, labelled_demographics
WITH verdicts AS (
    SELECT site,
           unnest(['dx_no_patient', 'dx_no_encounter', 'dx_before_birth', 'dx_after_death',
                   'dx_late']) AS check_name,
           unnest([
               NOT EXISTS (FROM demographic p WHERE p.site = d.site AND p.patid = d.patid),
               NOT EXISTS (FROM encounter e
                           WHERE e.site = d.site AND e.encounterid = d.encounterid),
               admit_date < (SELECT min(birth_date) FROM demographic p
                             WHERE p.site = d.site AND p.patid = d.patid),
               admit_date > (SELECT max(death_date) FROM death p
                             WHERE p.site = d.site AND p.patid = d.patid),
               make_timestamp(epoch_us(loaded_at))::DATE > admit_date + 30]) AS failed
    FROM diagnosis d
    UNION ALL
    SELECT site, 'discharge_before_admit', discharge_date < admit_date FROM encounter
    UNION ALL
    SELECT site, 'rx_bad_date', start_text IS NOT NULL AND rx_start_date IS NULL
    FROM dated_prescriptions
    UNION ALL
    SELECT site, 'race_ethnicity_issue', starts_with(race_ethnicity, 'ISSUE')
    FROM labelled_demographics
)
SELECT site, check_name, count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM verdicts
GROUP BY ALL
