-- uses: followup_time, cohort_comorbidity
WITH life_table AS (
    SELECT cci_category, followup_days,
           sum(count(*)) OVER (PARTITION BY cci_category ORDER BY followup_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (end_reason = 'pasc') AS onsets,
           count(*) FILTER (end_reason = 'death') AS deaths,
           count(*) FILTER (end_reason = 'censored') AS censored
    FROM followup_time
    JOIN cohort_comorbidity USING (syn_pt_id)
    GROUP BY cci_category, followup_days
), surviving AS (
    SELECT *, product(1 - (onsets + deaths) / at_risk) OVER by_day AS event_free,
           coalesce(product(1 - (onsets + deaths) / at_risk)
                        OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS so_far
    FROM life_table
    WINDOW by_day AS (PARTITION BY cci_category ORDER BY followup_days)
)
SELECT * EXCLUDE (so_far),
       sum(so_far * onsets / at_risk) OVER (PARTITION BY cci_category ORDER BY followup_days)
           AS cumulative_incidence
FROM surviving
