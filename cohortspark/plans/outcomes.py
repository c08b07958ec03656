"""Jobs that identify each patient's incident conditions after infection.

In jobs that accept them, ``category`` is the definition column to group codes by, and ``aligned``
is a saved result of ``align_to_index`` to read instead of the patient tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions import bands
from cohortspark.operators import matrices, onsets
from cohortspark.operators.indications import prescription_date
from cohortspark.operators.lookups import filter_by_codes
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import TableInput
from cohortspark.vocabulary import CATEGORY_COL, OFFSET_COL, PATIENT_KEY


def incident_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    definition: TableInput = None,
    category: str = CATEGORY_COL,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Find each patient's incident condition categories after the acute period.

    A category is incident if it is diagnosed between the blackout period and the follow-up horizon,
    and never before the blackout period. ``category`` is the definition column to group codes by,
    and ``patient`` is the name of the output's patient column.
    """
    study = Study(spark, data_dir, design, pasc_definition=definition)
    history, index = (
        df.withColumnRenamed(PATIENT_KEY, patient)
        for df in (study.history, study.index)
    )
    return onsets.incident_conditions(
        history,
        study.definition,
        index,
        category=category,
        window=design.window,
        patient=patient,
    )


def align_to_index(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the cohort's deduplicated diagnoses with their day offsets from the index date.

    ``days_from_index`` is negative before the index date, and ``index_to_admit`` is its negation.
    Outcome and comorbidity steps can reuse the saved result without repeating the join.
    """
    study = Study(spark, data_dir, design)
    return _with_offsets(study.history, study).distinct()


def incident_conditions_prealigned(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    aligned: TableInput = None,
) -> DataFrame:
    """Find incident conditions by ``pasc_name_simple`` from diagnoses with precomputed offsets.

    ``aligned`` is a saved result of ``align_to_index``; if omitted, the offsets are computed first.
    """
    study = Study(spark, data_dir, design, aligned=aligned)
    if aligned is None:
        outcome_diagnoses = filter_by_codes(
            study.history, "dx", study.definition.select("i10_code")
        )
        aligned_df = _with_offsets(outcome_diagnoses, study)
    else:
        aligned_df = study.tables["aligned"]
    return onsets.incident_conditions(
        aligned_df, study.definition, category="pasc_name_simple", window=design.window
    )


def patient_outcome(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    index: TableInput = None,
    diagnosis: TableInput = None,
    definition: TableInput = None,
    category: str = CATEGORY_COL,
) -> DataFrame:
    """Return each cohort patient's long-COVID status, primary subphenotype and its onset.

    ``pasc_yn`` is 1 if any category first occurred after the blackout period. The subphenotype is
    the category with the earliest onset, or null if the patient has none.
    """
    overrides = {"index": index, "diagnosis": diagnosis, "pasc_definition": definition}
    study = Study(spark, data_dir, design, category, **overrides)
    patients = study.index.select(PATIENT_KEY, "index_date")
    return onsets.with_patient_outcomes(
        patients, study.matrix_cells, window=design.window
    )


def primary_subphenotype(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    category: str = CATEGORY_COL,
    aligned: TableInput = None,
) -> DataFrame:
    """Return each affected patient's first incident category, with its onset day and interval."""
    cells = Study(spark, data_dir, design, category, aligned=aligned).matrix_cells
    return onsets.primary_subphenotype(cells, window=design.window)


def distinct_events(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return one row per patient, category and day, regardless of how many codes were recorded."""
    outcome_days = Study(spark, data_dir, design).outcome_days
    return outcome_days.select(PATIENT_KEY, CATEGORY_COL, "admit_date", OFFSET_COL)


def onset_interval(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Bin every incident condition, not only the primary one, into a 30-day onset interval."""
    interval = bands.onset_interval("days_incidence", design.window).alias(
        "onset_interval"
    )
    conditions = Study(spark, data_dir, design).new_conditions
    return conditions.select(PATIENT_KEY, CATEGORY_COL, "days_incidence", interval)


def first_offset_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    category: str = CATEGORY_COL,
    aligned: TableInput = None,
    definition: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Save the patient-by-category matrix of first offsets and return its non-null cells.

    Each cell is the number of days from the index date to the category's first diagnosis outside
    the blackout period. Diagnoses on the period's two boundary days are included here. A negative
    offset means the condition is pre-existing.
    """
    study = Study(
        spark, data_dir, design, category, aligned=aligned, pasc_definition=definition
    )
    matrix = matrices.to_wide(study.matrix_cells, "first_offset", study.category_names)
    saved = save_table(
        matrix, resolve_output_folder(spark, folder), "first_offset_matrix"
    )
    return matrices.to_long(
        saved, "first_offset", study.category_names, category=category
    ).dropna()


def first_date_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    every_category: bool = False,
    category: str = CATEGORY_COL,
    aligned: TableInput = None,
    definition: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Save the matrix of first diagnosis dates and return all dates with the earliest flagged.

    The saved matrix contains only each patient's earliest date, unless ``every_category`` is set.
    """
    study = Study(
        spark, data_dir, design, category, aligned=aligned, pasc_definition=definition
    )
    cells = materialize(matrices.mark_earliest(study.matrix_cells.drop("first_offset")))
    cells_to_save = cells if every_category else cells.filter("is_earliest")
    matrix = matrices.to_wide(cells_to_save, "first_date", study.category_names)
    save_table(matrix, resolve_output_folder(spark, folder), "first_date_matrix")
    return cells.withColumnRenamed(CATEGORY_COL, category)


def status_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    category: str = CATEGORY_COL,
    aligned: TableInput = None,
    definition: TableInput = None,
    folder: str | None = None,
) -> DataFrame:
    """Save the patient-by-category status matrix and return it in long format.

    The status is 1 (incident), -1 (pre-existing) or 0 (absent). Every patient in the first-offset
    matrix has a status for every category.
    """
    study = Study(
        spark, data_dir, design, category, aligned=aligned, pasc_definition=definition
    )
    offsets = matrices.to_wide(study.matrix_cells, "first_offset", study.category_names)
    matrix = matrices.status_matrix(offsets, design.window)
    saved = save_table(matrix, resolve_output_folder(spark, folder), "status_matrix")
    return matrices.to_long(saved, "status", study.category_names, category=category)


def new_medication_classes(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Find the drug classes that each patient was first prescribed after the acute period.

    Applies the incident condition rule to ATC classes, since new drugs can reveal uncoded illness.
    Prescriptions without a valid start date fall back to their order date.
    """
    study = Study(spark, data_dir, design)
    dated_prescriptions = study.tables["prescribing"].withColumn(
        "day", prescription_date()
    )
    prescriptions = dated_prescriptions.filter(F.col("day") <= design.period.end)
    aligned = onsets.align_event_days_to_index(
        prescriptions, study.index, "atc_code", day="day"
    )
    first_prescriptions = onsets.first_occurrences(
        aligned, "atc_code", design.window, day="day"
    )
    return onsets.get_new_onsets(first_prescriptions)


def _with_offsets(diagnosis: DataFrame, study: Study) -> DataFrame:
    events = diagnosis.select(PATIENT_KEY, "admit_date", "dx")
    aligned = onsets.align_events_to_index(events, study.index, heavy=study.heavy)
    return aligned.withColumn(onsets.REVERSED_OFFSET_COL, -F.col(OFFSET_COL))
