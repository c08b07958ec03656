-- uses: analytic_flat_file
SELECT coalesce(f.sex, 'All') AS sex, grouping(f.sex) = 1 AS is_total,
       nullif(count(DISTINCT syn_pt_id) FILTER (pasc_yn = 0), 0) AS pasc_0,
       nullif(count(DISTINCT syn_pt_id) FILTER (pasc_yn = 1), 0) AS pasc_1,
       nullif(count(DISTINCT syn_pt_id), 0) AS pasc_all
FROM analytic_flat_file f
WHERE f.sex IS NOT NULL
GROUP BY ROLLUP (f.sex)
