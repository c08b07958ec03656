-- uses: extended_indications
-- Which cohort criteria each patient with an indication in the study period meets.
SELECT syn_pt_id,
       count(*) FILTER (index_result = 'positive') > 0 AS positive_lab,
       count(*) FILTER (enc_type IN ('IP', 'EI')) > 0 AS inpatient_dx,
       count(DISTINCT index_date) FILTER (enc_type IN ('AV', 'ED', 'TH', 'OA')) > 1
           AS two_outpatient_dx,
       bool_or(index_type = 'covid_dx') AS any_dx,
       count(*) FILTER (enc_type IN ('AV', 'ED', 'TH', 'OA')) > 0 AS outpatient_dx,
       bool_or(index_type = 'complications') AS complications,
       bool_or(index_type = 'pasc') AS coded_pasc,
       bool_or(index_type = 'paxlovid') AS paxlovid,
       bool_or(index_type = 'remdesivir') AS remdesivir
FROM extended_indications
WHERE syn_pt_id IS NOT NULL AND index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
GROUP BY syn_pt_id
