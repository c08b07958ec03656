-- uses: study_arms, outcome_definition
WITH seen AS (
    SELECT syn_pt_id, is_case, left(dx, 3) AS code_family,
           bool_or(admit_date - index_date <= -8) AS had_it,
           bool_or(admit_date - index_date BETWEEN 31 AND 180) AND NOT had_it AS got_it
    FROM diagnosis d
    JOIN study_arms ON syn_pt_id = d.site || '_' || d.patid
    WHERE admit_date <= DATE '2022-07-30' AND length(dx) >= 3
    GROUP BY syn_pt_id, is_case, code_family
), counts AS (
    SELECT code_family,
           (SELECT count(*) FROM covid_index_event) - count(*) FILTER (is_case AND had_it) AS n,
           count(*) FILTER (is_case AND got_it) AS a,
           (SELECT count(*) FROM negative_test_controls) - count(*) FILTER (NOT is_case AND had_it)
               AS m,
           count(*) FILTER (NOT is_case AND got_it) AS c
    FROM seen
    GROUP BY code_family
)
SELECT code_family, n AS cases_at_risk, a AS cases_incident, m AS controls_at_risk,
       c AS controls_incident, if(a > 0 AND c > 0, (a / n) / (c / m), NULL) AS risk_ratio,
       EXISTS (FROM outcome_definition WHERE starts_with(i10_code, code_family)) AS in_definition
FROM counts
WHERE a + c > 0
