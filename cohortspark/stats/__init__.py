"""Epidemiological estimators computed from patient data aggregated in Spark."""
