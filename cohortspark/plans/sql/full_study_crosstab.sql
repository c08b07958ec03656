-- uses: outcome_crosstab
SELECT * FROM outcome_crosstab
