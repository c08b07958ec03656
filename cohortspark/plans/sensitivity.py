"""Jobs that measure the findings' sensitivity to sparse, misspelt or superseded records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.functions.codes import normalize_code
from cohortspark.operators.changes import diff_findings
from cohortspark.operators.indications import get_test_codes
from cohortspark.operators.lookups import join_lookup, filter_by_codes
from cohortspark.operators.onsets import compute_condition_persistence
from cohortspark.operators.quality import PLACEHOLDER_DATE
from cohortspark.operators.timelines import with_observation_metrics
from cohortspark.plans.study import Study
from cohortspark.runtime import MAX_BROADCAST_KEYS, create_local_dataframe, materialize
from cohortspark.sources.tables import RECORD_ID_COLUMNS, SCHEMAS
from cohortspark.vocabulary import PATIENT_KEY


def confirmed_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    min_gap_days: int = 28,
) -> DataFrame:
    """Flag incident conditions confirmed by a repeat diagnosis at least ``min_gap_days`` later."""
    return compute_condition_persistence(
        Study(spark, data_dir, design).outcome_days, min_gap_days, design.window
    )


def patient_observation(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute observation metrics for each cohort patient before and after infection.

    Without baseline visits a pre-existing condition appears incident, and without follow-up visits
    no condition can be detected. ``is_observed`` flags patients who have both.
    """
    study = Study(spark, data_dir, design)
    visits = study.until_end("encounter", "admit_date").filter(
        F.col("admit_date") > PLACEHOLDER_DATE
    )
    patients = study.outcomes.select(PATIENT_KEY, "pasc_yn")
    metrics = with_observation_metrics(patients, visits, study.index, design.window)
    return metrics.withColumn(
        "is_observed", F.least("baseline_visits", "followup_visits") > 0
    )


def code_spelling_changes(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the findings that would change if padded, lower-case and undotted codes also matched.

    Codes are normalized in both the outcome definition and the diagnoses. Each distinct raw code is
    normalized once, and only diagnoses with codes relevant to the study are then read.
    """
    exact_study = Study(spark, data_dir, design)
    definition = exact_study.definition.withColumn(
        "i10_code", normalize_code("i10_code")
    )
    diagnosis = exact_study.tables["diagnosis"]
    raw_codes = materialize(diagnosis.select("dx").distinct())
    code_mapping = raw_codes.withColumn("code", normalize_code("dx"))
    relevant_mapping = filter_by_codes(
        code_mapping, "code", _get_relevant_diagnosis_codes(definition, design)
    )
    normalized_df = (
        join_lookup(diagnosis, relevant_mapping, "dx")
        .drop("dx")
        .withColumnRenamed("code", "dx")
    )
    normalized_study = Study(
        spark,
        data_dir,
        _without_saved_tables(design),
        diagnosis=normalized_df,
        pasc_definition=definition,
    )
    return diff_findings(exact_study.new_conditions, normalized_study.new_conditions)


def record_correction_changes(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return the findings that would change if only the latest version of each record were used.

    The study uses every delivered version, so a positive test qualifies a patient as a case even
    if the result was later reversed.
    """
    original_study = Study(spark, data_dir, design)
    tables = original_study.tables
    relevant_codes = {
        "diagnosis": (
            "dx",
            _get_relevant_diagnosis_codes(original_study.definition, design),
        ),
        "lab_result_cm": (
            "lab_loinc",
            get_test_codes(tables["covid_tests"], design.test_types),
        ),
        "prescribing": (
            "rxnorm_cui",
            sorted(set().union(*design.drug_code_sets.values())),
        ),
    }
    current_tables = {
        name: _drop_superseded_records(
            filter_by_codes(tables[name], *relevant_codes[name]), tables[name], name
        )
        for name in design.index_tables
    }
    corrected_study = Study(
        spark, data_dir, _without_saved_tables(design), **current_tables
    )
    return diff_findings(original_study.new_conditions, corrected_study.new_conditions)


def _drop_superseded_records(
    relevant_df: DataFrame, full_df: DataFrame, table_name: str
) -> DataFrame:
    """Drop rows of ``relevant_df`` whose record has a later version anywhere in ``full_df``."""
    record_keys = ["site", RECORD_ID_COLUMNS[table_name]]
    relevant_keys = materialize(relevant_df.select(record_keys).distinct())
    if relevant_keys.count() <= MAX_BROADCAST_KEYS:
        relevant_keys = F.broadcast(relevant_keys)
    versions = full_df.select(*record_keys, "loaded_at").join(
        relevant_keys, record_keys, "left_semi"
    )
    redelivered = (
        versions.groupBy(record_keys)
        .agg(
            F.min("loaded_at").alias("first_sent"),
            F.max("loaded_at").alias("last_sent"),
        )
        .filter(F.col("first_sent") < F.col("last_sent"))
    )
    is_current = F.col("last_sent").isNull() | (
        F.col("loaded_at") == F.col("last_sent")
    )
    joined_df = relevant_df.join(materialize(redelivered), record_keys, "left")
    return joined_df.filter(is_current).select(relevant_df.columns)


def _get_relevant_diagnosis_codes(
    definition: DataFrame, design: StudyDesign
) -> DataFrame:
    """Return all diagnosis codes that can indicate an infection or an outcome."""
    infection_codes = sorted(set().union(*design.diagnosis_code_sets.values()))
    infection_codes_df = create_local_dataframe(
        definition.sparkSession, zip(infection_codes), "i10_code string"
    )
    return definition.select("i10_code").union(infection_codes_df)


def _without_saved_tables(design: StudyDesign) -> StudyDesign:
    """Return the design without saved intermediate tables, which would hide source data changes."""
    inputs = {name: path for name, path in design.inputs.items() if name in SCHEMAS}
    return replace(design, inputs=inputs)
