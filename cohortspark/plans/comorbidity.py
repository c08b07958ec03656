"""Jobs that score the cohort's baseline comorbidity burden as of the index date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions import bands
from cohortspark.operators import comorbidity
from cohortspark.plans.study import Study
from cohortspark.runtime import (
    collect_distinct_values,
    materialize,
    resolve_output_folder,
    union_all,
)
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import TableInput
from cohortspark.vocabulary import PATIENT_KEY


def charlson_score(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    mapping: TableInput = None,
    aligned: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute the categories, Charlson score and score band of each patient with any comorbidity.

    The wide table, with one weight column per category, is saved as ``charlson_weights``.
    If ``aligned`` (a saved result of ``align_to_index``) is given, no other patient table is read.
    """
    study = Study(spark, data_dir, design, charlson_mapping=mapping, aligned=aligned)
    conditions = materialize(study.comorbidities)
    weights = comorbidity.build_weight_matrix(
        conditions, collect_distinct_values(study.mapping, "category")
    )
    save_table(weights, resolve_output_folder(spark, folder), "charlson_weights")
    return comorbidity.compute_charlson_scores(conditions)


def charlson_age_adjusted(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    mapping: TableInput = None,
) -> DataFrame:
    """Add age points to the Charlson score, and warn about patients whose age is missing.

    Each decade from age 50 at the index date adds a point, up to four. A missing birth date yields
    the sentinel value -111 and no band, so it cannot be mistaken for a valid score.
    """
    study = Study(spark, data_dir, design, charlson_mapping=mapping)
    scores = (
        comorbidity.compute_charlson_scores(study.comorbidities)
        .join(study.index.select(PATIENT_KEY, "index_date"), PATIENT_KEY)
        .join(
            study.current_demographics.select(PATIENT_KEY, "birth_date"),
            PATIENT_KEY,
            "left",
        )
    )
    columns = (
        PATIENT_KEY,
        "cci_score",
        "age_score",
        "cci_score_age_based",
        "cci_category_age_based",
    )
    adjusted_scores = materialize(comorbidity.add_age_points(scores).select(*columns))
    comorbidity.warn_on_missing_ages(adjusted_scores)
    return adjusted_scores


def charlson_repaired(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    mapping: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Score every cohort patient with both the original and the repaired prefix mapping.

    The mapping rows whose prefix changed are saved as ``prefix_repairs``.
    """
    study = Study(spark, data_dir, design, charlson_mapping=mapping)
    repairs = comorbidity.prefix_repairs(study.mapping)
    save_table(repairs, resolve_output_folder(spark, folder), "prefix_repairs")
    mapping_versions = {
        "cci_score": study.mapping,
        "cci_score_repaired": comorbidity.repair_prefixes(study.mapping),
    }
    combined_mapping = union_all(
        df.withColumn("version", F.lit(name)) for name, df in mapping_versions.items()
    )
    scores = (
        comorbidity.comorbidities(
            study.history, combined_mapping, study.index, by=["version"]
        )
        .groupBy(PATIENT_KEY)
        .pivot("version", list(mapping_versions))
        .agg(F.sum("score").cast("int"))
    )
    return (
        study.index.select(PATIENT_KEY)
        .join(scores, PATIENT_KEY, "left")
        .fillna(0)
        .withColumn("cci_category_repaired", bands.charlson_band("cci_score_repaired"))
    )


def charlson_band(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count cohort patients by site and comorbidity band, including those with no comorbidity."""
    study = Study(spark, data_dir, design)
    scores = comorbidity.with_charlson(study.index, study.comorbidities)
    return scores.groupBy("site", "cci_category").agg(F.count("*").alias("patients"))
