-- uses: incident_conditions
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY ccsr_category) AS size FROM incident_conditions
)
SELECT a.ccsr_category AS category_a, b.ccsr_category AS category_b, count(*) AS patients,
       count(*) FILTER (a.days_incidence < b.days_incidence) AS a_first,
       count(*) FILTER (b.days_incidence < a.days_incidence) AS b_first,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM covid_index_event) / (a.size * b.size) AS lift
FROM sized a
JOIN sized b ON a.syn_pt_id = b.syn_pt_id AND a.ccsr_category < b.ccsr_category
GROUP BY a.ccsr_category, b.ccsr_category, a.size, b.size
