"""Jobs that select cohorts and their index events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import design as presets
from cohortspark.design import DEFAULT_DESIGN, Criterion, Period, StudyDesign
from cohortspark.functions.dates import in_period
from cohortspark.operators import cohorts
from cohortspark.operators.tabulation import compute_attrition
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize
from cohortspark.sources.tables import TableInput
from cohortspark.vocabulary import PATIENT_KEY


def covid_index_event(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    indications: TableInput = None,
) -> DataFrame:
    """Return the first indication of infection for each patient who meets the case definition.

    Precomputed ``indications`` are used if given; otherwise they are built from the raw tables.
    """
    return Study(spark, data_dir, design, indications=indications).index


def first_indication(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    period: Period = presets.SURVEILLANCE_PERIOD,
    day: str = "index_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Return each patient's first indication of any kind, without applying a case definition.

    ``day`` and ``patient`` name the result's date and patient columns.
    """
    all_indications = Study(spark, data_dir, design).indications(design.all_kinds)
    events = all_indications.withColumnsRenamed(
        {"index_date": day, PATIENT_KEY: patient}
    )
    return cohorts.get_first_event(events, period, day=day, patient=patient)


def index_candidates(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """List every indication from which a cohort patient's index event is chosen."""
    study = Study(spark, data_dir, design)
    indications = materialize(study.indications_in_period(design.index_kinds))
    cohort = cohorts.select_cohort(indications, *design.criteria)
    return cohorts.index_candidates(indications, cohort, heavy=study.heavy)


def cohort_definition(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """List the patients who meet the case definition, with a flag for each of its criteria.

    Only indications in the study period count. A patient qualifies by meeting any one criterion.
    """
    indications = Study(spark, data_dir, design).indications_in_period(
        design.index_kinds
    )
    return cohorts.flag_criteria_met(indications, design.criteria)


def cohort_positive_lab(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with a positive COVID-19 test."""
    return _cohort(Study(spark, data_dir, design), presets.POSITIVE_LAB)


def cohort_any_dx(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with a COVID-19 diagnosis in any setting."""
    return _cohort(Study(spark, data_dir, design), presets.ANY_DX)


def cohort_inpatient_dx(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with an inpatient COVID-19 diagnosis."""
    return _cohort(Study(spark, data_dir, design), presets.INPATIENT_DX)


def cohort_outpatient_dx(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with an outpatient COVID-19 diagnosis."""
    return _cohort(Study(spark, data_dir, design), presets.OUTPATIENT_DX)


def cohort_two_outpatient_dx(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with outpatient COVID-19 diagnoses on two different days."""
    return _cohort(Study(spark, data_dir, design), presets.TWO_OUTPATIENT_DX)


def cohort_complications(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with a coded complication of COVID-19."""
    return _cohort(Study(spark, data_dir, design), presets.COMPLICATION_DX)


def cohort_coded_pasc(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients with an explicit long-COVID diagnosis code."""
    return _cohort(Study(spark, data_dir, design), presets.CODED_PASC_DX)


def cohort_paxlovid(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients who were prescribed Paxlovid."""
    return _cohort(Study(spark, data_dir, design), presets.PAXLOVID_RX)


def cohort_remdesivir(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Select the patients who were prescribed remdesivir."""
    return _cohort(Study(spark, data_dir, design), presets.REMDESIVIR_RX)


def case_definition_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    criteria: tuple[Criterion, ...] = presets.ALL_CRITERIA,
) -> DataFrame:
    """Count patients by the exact combination of criteria they meet, to compare definitions.

    Rows are mutually exclusive, so the cohort size under any proposed definition is a sum of rows.
    """
    kinds = [criterion.kind for criterion in criteria]
    indications = Study(spark, data_dir, design).indications_in_period(kinds)
    flags = cohorts.flag_criteria_met(indications, criteria)
    return flags.groupBy([criterion.name for criterion in criteria]).agg(
        F.count("*").alias("patients")
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Count the patients remaining after each selection step, per site and overall.

    The steps are: any indication, an indication in the study period, the case definition, a
    demographic record, and long COVID. A null site marks the overall row.
    """
    study = Study(spark, data_dir, design)
    study.keep_indications()
    indication_flags = (
        study.indications()
        .dropna(subset=PATIENT_KEY)
        .groupBy(PATIENT_KEY)
        .agg(
            F.collect_set("site").alias("sites"),
            F.lit(True).alias("any_indication"),
            F.bool_or(in_period("index_date", design.period)).alias("in_period"),
        )
    )
    cohort_flags = study.outcomes.select(
        PATIENT_KEY,
        F.lit(True).alias("qualified"),
        (F.col("pasc_yn") == 1).alias("with_pasc"),
    )
    demographic_keys = study.tables["demographic"].select(PATIENT_KEY).distinct()
    demographic_flags = demographic_keys.withColumn("with_demographics", F.lit(True))
    patients = indication_flags.join(cohort_flags, PATIENT_KEY, "left").join(
        demographic_flags, PATIENT_KEY, "left"
    )
    steps = (
        "any_indication",
        "in_period",
        "qualified",
        "with_demographics",
        "with_pasc",
    )
    return compute_attrition(patients, steps)


def _cohort(study: Study, criterion: Criterion) -> DataFrame:
    return cohorts.select_cohort(
        study.indications_in_period([criterion.kind]), criterion
    )
