-- uses: primary_subphenotype, onset_intervals
SELECT subphenotype_name, listed_interval AS subphenotype_interval, organ_system, color,
       count(*) FILTER (p.subphenotype_interval = listed_interval) AS patients,
       patients / count(*) AS patient_share
FROM (SELECT *, unnest((SELECT list(interval_label) FROM onset_intervals)) AS listed_interval
      FROM primary_subphenotype) p
LEFT JOIN system_crosswalk ON ccsr_category = subphenotype_name
GROUP BY subphenotype_name, listed_interval, organ_system, color
