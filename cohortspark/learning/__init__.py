"""Models trained on the cohort: risk prediction, subtyping, diagnosis topics and case finding."""
