"""DataFrame transformations that implement the steps of a cohort study.

The data can be heavily skewed on any patient, site or code; for example, sites use placeholder
records for unidentified patients. Before a per-patient join or window, event rows are therefore
either aggregated to one row per patient and day, or salted with ``skew.salted_join``.
"""
