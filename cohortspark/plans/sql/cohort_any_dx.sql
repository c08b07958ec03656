-- uses: criteria_flags
SELECT syn_pt_id FROM criteria_flags WHERE any_dx
