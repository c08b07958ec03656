-- uses: extended_indications
SELECT *
FROM extended_indications
WHERE syn_pt_id IS NOT NULL AND index_date BETWEEN DATE '2020-03-01' AND DATE '2023-03-01'
QUALIFY row_number() OVER (
    PARTITION BY syn_pt_id
    ORDER BY index_date, index_type, index_result NULLS LAST, enc_type NULLS LAST, site) = 1
