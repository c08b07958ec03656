"""Jobs that summarise each patient's diagnoses relative to the index date."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.codes import code_family
from cohortspark.functions.offsets import NEW, PREEXISTING, onset_status
from cohortspark.operators import onsets
from cohortspark.operators.comorbidity import with_charlson
from cohortspark.operators.trajectories import mine_frequent_sequences
from cohortspark.plans import outcomes
from cohortspark.plans.comorbidity import charlson_score
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder, run_concurrently
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import TableInput
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY

MATRIX_JOBS = (
    outcomes.first_offset_matrix,
    outcomes.first_date_matrix,
    outcomes.status_matrix,
)


def aligned_patient_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    aligned: TableInput = None,
    definition: TableInput = None,
    category: str = "pasc_name_simple",
    mapping: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Derive each patient's comorbidity, incident and pre-existing categories, and outcome status.

    ``aligned`` is a saved result of ``align_to_index``; if omitted, it is computed and saved as
    ``aligned_diagnoses``. Also saves the offset, date and status matrices by ``category`` and the
    comorbidity weights table, under the same names as their standalone jobs.
    """
    folder = resolve_output_folder(spark, folder)
    if aligned is None:
        aligned_df = outcomes.align_to_index(spark, data_dir, design=design)
        aligned = save_table(aligned_df, folder, "aligned_diagnoses")
    matrix_jobs = [
        partial(job, category=category, definition=definition) for job in MATRIX_JOBS
    ]
    run_concurrently(
        spark,
        lambda job: job(spark, data_dir, design=design, aligned=aligned, folder=folder),
        [*matrix_jobs, partial(charlson_score, mapping=mapping)],
    )

    overrides = {
        "aligned": aligned,
        "pasc_definition": definition,
        "charlson_mapping": mapping,
    }
    study = Study(spark, data_dir, design, category, **overrides)
    patients = study.tables["aligned"].select(PATIENT_KEY).dropna().distinct()
    scored_patients = with_charlson(patients, study.comorbidities)
    status = onset_status("first_offset", design.window)
    category_summary = study.matrix_cells.groupBy(PATIENT_KEY).agg(
        _concat_matching_categories(status == NEW).alias("new_categories"),
        _concat_matching_categories(status == PREEXISTING).alias(
            "preexisting_categories"
        ),
        F.min_by("first_date", "first_offset").alias("earliest_date"),
    )
    return (
        onsets.with_patient_outcomes(
            scored_patients, study.matrix_cells, window=design.window
        )
        .join(category_summary, PATIENT_KEY, "left")
        .fillna("", ["new_categories", "preexisting_categories"])
    )


def diagnosis_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    min_patients: int = 5,
    one_in: int = 5_000,
) -> DataFrame:
    """Mine frequent sequences of incident code families, with no limit on sequence length.

    Onset days within a sequence strictly increase, and other onsets may occur between them. The
    minimum support is the larger of ``min_patients`` and ``1 / one_in`` of the cohort.
    """
    study = Study(spark, data_dir, design)
    index = materialize(study.index.select(PATIENT_KEY, "index_date"))
    families = study.history.select(
        PATIENT_KEY, "admit_date", code_family("dx").alias("family")
    )
    aligned = onsets.align_events_to_index(families.dropna(), index, heavy=study.heavy)
    new_onsets = onsets.get_new_onsets(
        onsets.first_occurrences(aligned, "family", design.window)
    )
    events = new_onsets.withColumnsRenamed({"family": "item", "days_incidence": "day"})
    sequences = mine_frequent_sequences(
        events, max(min_patients, -(-index.count() // one_in))
    )
    return sequences.select(
        F.array_join("items", ">").alias("trajectory"),
        F.size("items").alias("families"),
        "patients",
        "continued_share",
        "median_last_day",
    )


def _concat_matching_categories(condition: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, F.col(CATEGORY_COL)))), "|"
    )
