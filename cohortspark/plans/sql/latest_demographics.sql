-- uses: labelled_demographics
-- Each patient's latest delivered version.
SELECT *
FROM labelled_demographics
QUALIFY row_number() OVER (PARTITION BY syn_pt_id ORDER BY loaded_at DESC) = 1
