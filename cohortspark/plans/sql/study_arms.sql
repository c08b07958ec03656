-- uses: covid_index_event, negative_test_controls
-- Cases and controls, each with their own index date.
SELECT syn_pt_id, site, index_date, true AS is_case FROM covid_index_event
UNION ALL
SELECT syn_pt_id, site, index_date, false FROM negative_test_controls
