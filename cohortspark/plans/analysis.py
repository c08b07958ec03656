"""Jobs that build the patient-level analysis tables and tabulate them."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators import tabulation
from cohortspark.operators.demographics import TRAIT_COLUMNS
from cohortspark.operators.sampling import stratified_sample
from cohortspark.plans.study import EXPOSURES, Study
from cohortspark.runtime import resolve_output_folder
from cohortspark.sources.files import save_table
from cohortspark.vocabulary import PATIENT_KEY


def analytic_flat_file(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Save the analytic flat file: index date, cleaned demographics, ages and long-COVID outcome.

    The file has one row per demographic record of a cohort patient, so patient counts must be
    distinct counts. It is saved as ``flat_file``, overwriting any previous version.
    """
    flat_file = Study(spark, data_dir, design).flat_file
    return save_table(flat_file, resolve_output_folder(spark, folder), "flat_file")


def study_covariates(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Build one modelling row per patient: demographics, comorbidity, exposures and outcome.

    Demographics come from the latest demographic record; patients without one are excluded. See
    ``operators.exposures`` for the ``hospitalized``, ``treated`` and ``vaccinated`` time windows.
    """
    return (
        Study(spark, data_dir, design)
        .covariates()
        .select(
            PATIENT_KEY,
            "site",
            "index_date",
            "sex",
            "race_ethnicity",
            "age_as_of_index",
            "age_as_of_index_group",
            "cci_score",
            "cci_category",
            *EXPOSURES,
            "pasc_yn",
        )
    )


def baseline_characteristics(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Summarize the baseline characteristics of patients with and without long COVID.

    This is the standard "Table 1": each group's count and proportion per characteristic and value.
    """
    patients = Study(spark, data_dir, design).covariates()
    return tabulation.summarize_characteristics_by_outcome(
        patients, [*TRAIT_COLUMNS, "cci_category", *EXPOSURES]
    )


def outcome_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    by: str = "sex",
) -> DataFrame:
    """Count patients by any flat file column and long-COVID status, without saving any output.

    Totals are distinct patient counts, so they can be less than the sum of their cells.
    """
    return tabulation.build_status_crosstab(
        Study(spark, data_dir, design).flat_file, by
    )


def outcome_cube(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Tabulate long-COVID rates by site, sex, race and ethnicity, and age, with all subtotals.

    A null dimension marks the subtotal over its values; patients with no recorded sex are excluded.
    Every subtotal is an exact count of distinct patients.
    """
    return tabulation.compute_outcome_rates(
        Study(spark, data_dir, design).flat_file, TRAIT_COLUMNS
    )


def chart_review_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Sample patients, stratified by site and status, to validate that status by chart review.

    The sample is deterministic for a given seed. ``sampling_weight`` scales results to the stratum.
    """
    patients = Study(spark, data_dir, design).outcomes
    return stratified_sample(patients, ["site", "pasc_yn"], size, seed)
