-- uses: study_arms, latest_demographics, age_bands
-- The stratum within which each case or control may be matched.
SELECT syn_pt_id, index_date, is_case,
       dense_rank() OVER (ORDER BY a.site, sex, age_band, year(index_date), month(index_date))
           AS stratum
FROM study_arms a
JOIN latest_demographics USING (syn_pt_id)
LEFT JOIN age_bands
    ON round_even((index_date - birth_date) / 365.2425::DOUBLE, 0) BETWEEN youngest AND oldest
