-- uses: labelled_demographics
SELECT site, syn_pt_id, birth_date, sex, race, hispanic, age_as_of_today, age_as_of_today_group,
       race_ethnicity
FROM labelled_demographics
