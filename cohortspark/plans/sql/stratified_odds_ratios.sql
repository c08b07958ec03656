-- uses: study_covariates
WITH strata AS (
    SELECT exposure, count(*) AS n,
           count(*) FILTER (exposed AND pasc_yn = 1) AS a,
           count(*) FILTER (exposed AND pasc_yn = 0) AS b,
           count(*) FILTER (NOT exposed AND pasc_yn = 1) AS c,
           count(*) FILTER (NOT exposed AND pasc_yn = 0) AS d
    FROM (SELECT *, unnest(['hospitalized', 'treated', 'vaccinated']) AS exposure,
                 unnest([hospitalized, treated, vaccinated]) AS exposed
          FROM study_covariates)
    GROUP BY exposure, site, age_as_of_index_group, cci_category, year(index_date),
             quarter(index_date)
)
SELECT exposure,
       coalesce(sum(a), 0)::BIGINT AS exposed_pasc,
       coalesce(sum(b), 0)::BIGINT AS exposed_other,
       coalesce(sum(c), 0)::BIGINT AS unexposed_pasc,
       coalesce(sum(d), 0)::BIGINT AS unexposed_other,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS pooled_odds_ratio
FROM (VALUES ('hospitalized'), ('treated'), ('vaccinated')) AS exposures(exposure)
LEFT JOIN strata USING (exposure)
GROUP BY exposure
