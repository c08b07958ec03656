-- uses: dated_prescriptions
SELECT site, syn_pt_id, rx_start_date AS index_date, 'paxlovid' AS index_type,
       NULL::VARCHAR AS index_result, NULL::VARCHAR AS enc_type
FROM dated_prescriptions
WHERE rx_start_date >= DATE '2020-03-01'
  -- RxNorm codes of Paxlovid and its ingredients.
  AND rxnorm_cui IN (
      '2587892', '2587893', '2587894', '2587895', '2587896', '2587897', '2587898', '2587899',
      '69108530', '69108506', '85762', '199249', '316647', '317150', '317488', '331537', '332450',
      '373795', '373796', '597728', '746644', '900574', '900575', '1802209', '1926065', '1926066')
