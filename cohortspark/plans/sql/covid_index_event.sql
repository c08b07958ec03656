-- uses: index_candidates
SELECT *
FROM index_candidates
QUALIFY row_number() OVER (
    PARTITION BY syn_pt_id
    ORDER BY index_date, index_type, index_result NULLS LAST, enc_type NULLS LAST, site) = 1
