-- uses: lab_indications, dx_indications, rx_indications
SELECT * FROM lab_indications
UNION ALL SELECT * FROM dx_indications
UNION ALL SELECT * FROM rx_indications
