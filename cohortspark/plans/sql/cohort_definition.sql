-- uses: criteria_flags
SELECT syn_pt_id, positive_lab, inpatient_dx, two_outpatient_dx
FROM criteria_flags
WHERE positive_lab OR inpatient_dx OR two_outpatient_dx
