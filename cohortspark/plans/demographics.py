"""Jobs that harmonise demographics across sites and audit the recoding."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.demographics import ethnicity_label, race_label, sex_label
from cohortspark.operators import demographics
from cohortspark.plans.study import Study
from cohortspark.sources.tables import TableInput
from cohortspark.vocabulary import PATIENT_KEY

CURRENT_AGE_COLUMNS = ("age_as_of_today", "age_as_of_today_group")


def demographic_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    demographic: TableInput = None,
) -> DataFrame:
    """Standardise demographic labels and add age as of ``design.today`` and ``race_ethnicity``.

    Sites use different codes, and pooled reports group by these columns. Values that match no
    rule get a distinct label so that they are not mistaken for unknown values.
    """
    demographic_df = Study(spark, data_dir, design, demographic=demographic).tables[
        "demographic"
    ]
    return demographics.clean(demographic_df, design.today).select(
        "site",
        PATIENT_KEY,
        *demographics.DEMOGRAPHIC_COLUMNS,
        *CURRENT_AGE_COLUMNS,
        "race_ethnicity",
    )


def demographic_recode(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Map sex, race and ethnicity codes to labels, leaving unmapped values unchanged."""
    demographic_df = Study(spark, data_dir, design).tables["demographic"]
    return demographics.recode_demographics(demographic_df).select(
        PATIENT_KEY, "sex", "race", "hispanic"
    )


def age_groups(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute age as of ``design.today`` for each demographic row and assign one of ten age groups.

    Groups use age rounded to the nearest year, not completed years: a patient aged 65.6 is ``66+``.
    """
    birth_dates_df = (
        Study(spark, data_dir, design)
        .tables["demographic"]
        .select(PATIENT_KEY, "birth_date")
    )
    return demographics.with_age(birth_dates_df, F.lit(design.today), "age_as_of_today")


def age_years(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute each cohort patient's age at the index date and today, using their latest birth date.

    Both ages are null for a patient without a demographic row or a birth date.
    """
    study = Study(spark, data_dir, design)
    columns = (
        PATIENT_KEY,
        "birth_date",
        "index_date",
        "age_as_of_index",
        "age_as_of_today",
    )
    return study.describe(study.index, "left").select(*columns)


def clean_sex(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Report how each site's sex codes map to labels, including unmapped codes."""
    return _audit_recoding(Study(spark, data_dir, design), "sex", sex_label)


def clean_race(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Report how each site's race codes map to labels, including unmapped codes."""
    return _audit_recoding(Study(spark, data_dir, design), "race", race_label)


def clean_ethnicity(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Report how each site's ethnicity codes map to labels, including unmapped codes."""
    return _audit_recoding(Study(spark, data_dir, design), "hispanic", ethnicity_label)


def race_ethnicity(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the reporting group and row count for each observed race and ethnicity combination."""
    cleaned_df = demographic_cleanup(spark, data_dir, design=design)
    grouped = cleaned_df.groupBy("race", "hispanic", "race_ethnicity")
    return grouped.agg(F.count("*").alias("row_count"))


def _audit_recoding(
    study: Study, column: str, label_fn: Callable[[str], Column]
) -> DataFrame:
    grouped = study.tables["demographic"].groupBy("site", F.col(column).alias("code"))
    return (
        grouped.agg(F.count("*").alias("row_count"))
        .withColumn("label", label_fn("code"))
        .withColumn("is_recoded", ~F.col("label").eqNullSafe(F.col("code")))
    )
