"""End-to-end batch jobs over a directory of pooled tables.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Optional keyword arguments:

* ``design``: the study's sites, dates, case definition and code sets; see ``StudyDesign``.
* ``folder``: the output directory for jobs that write data. Defaults to a new directory under
  ``spark.checkpoint.dir``; pass the same directory again to refresh or resume.
* Input overrides such as ``definition`` or ``index``: a DataFrame, or a path to Parquet or CSV
  data, to use instead of reading or deriving that table from ``data_dir``.
"""
