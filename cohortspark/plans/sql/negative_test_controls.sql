-- uses: extended_indications
SELECT syn_pt_id, min(site) AS site, min(index_date) AS index_date,
       count(DISTINCT index_date) AS test_days
FROM extended_indications
ANTI JOIN (FROM extended_indications WHERE index_result IS DISTINCT FROM 'negative')
    USING (syn_pt_id)
WHERE syn_pt_id IS NOT NULL AND index_date BETWEEN DATE '2020-03-01' AND DATE '2022-07-30'
GROUP BY syn_pt_id
