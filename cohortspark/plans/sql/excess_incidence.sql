-- uses: study_arms, tag_category, outcome_categories
WITH seen AS (
    SELECT syn_pt_id, is_case, ccsr_category,
           bool_or(admit_date - index_date <= -8) AS had_it,
           bool_or(admit_date - index_date BETWEEN 31 AND 180) AND NOT had_it AS got_it
    FROM tag_category
    JOIN study_arms USING (syn_pt_id)
    WHERE admit_date <= DATE '2022-07-30'
    GROUP BY syn_pt_id, is_case, ccsr_category
), counts AS (
    SELECT ccsr_category,
           (SELECT count(*) FROM covid_index_event) - count(*) FILTER (is_case AND had_it) AS n,
           count(*) FILTER (is_case AND got_it) AS a,
           (SELECT count(*) FROM negative_test_controls) - count(*) FILTER (NOT is_case AND had_it)
               AS m,
           count(*) FILTER (NOT is_case AND got_it) AS c
    FROM outcome_categories
    LEFT JOIN seen USING (ccsr_category)
    GROUP BY ccsr_category
), ratios AS (
    SELECT *, if(a > 0 AND c > 0, (a / n) / (c / m), NULL) AS risk_ratio,
           if(a > 0 AND c > 0, exp(1.96 * sqrt(1 / a - 1 / n + 1 / c - 1 / m)), NULL) AS margin
    FROM counts
)
SELECT ccsr_category, n AS cases_at_risk, a AS cases_incident, m AS controls_at_risk,
       c AS controls_incident, risk_ratio, risk_ratio / margin AS ci_low,
       risk_ratio * margin AS ci_high
FROM ratios
