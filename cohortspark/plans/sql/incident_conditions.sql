-- uses: distinct_events
SELECT syn_pt_id, ccsr_category,
       min(days_from_index) AS days_incidence, min(admit_date) AS date_incidence,
       year(min(admit_date))::INT AS year_incidence, month(min(admit_date))::INT AS month_incidence
FROM distinct_events
WHERE days_from_index <= -8 OR days_from_index BETWEEN 31 AND 180
GROUP BY syn_pt_id, ccsr_category
HAVING min(days_from_index) > 0
