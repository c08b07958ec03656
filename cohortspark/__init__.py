"""Multi-site clinical cohort analytics on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions such as age bands and recodes.
* ``sources``: input tables, site extraction and persisted results.
* ``operators``: DataFrame transformations for a cohort study.
* ``stats`` and ``learning``: estimators and models fitted on the output of those transformations.
* ``plans`` and ``streaming``: end-to-end jobs, each callable as ``job(spark, data_dir)``.
"""

from cohortspark.design import Criterion, OnsetWindow, Period, StudyDesign

__all__ = ["Criterion", "OnsetWindow", "Period", "StudyDesign"]
__version__ = "0.1.0"
