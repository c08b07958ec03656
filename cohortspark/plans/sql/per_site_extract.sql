-- uses: dated_prescriptions
SELECT site, syn_pt_id, prescribingid, rxnorm_cui, rxnorm_name, atc_code, atc_name,
       rx_order_date, rx_start_date, rx_end_date
FROM dated_prescriptions
