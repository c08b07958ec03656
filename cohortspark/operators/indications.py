"""Extract dated COVID-19 indications from labs, diagnoses and prescriptions into a common schema.

All transformations are stateless, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import vocabulary
from cohortspark.design import PANDEMIC_START, Period
from cohortspark.functions.codes import is_positive_result
from cohortspark.functions.dates import in_period, strict_date
from cohortspark.operators.lookups import filter_by_codes
from cohortspark.runtime import union_all
from cohortspark.sources.conform import conform
from cohortspark.vocabulary import (
    COVID_DX,
    LAB,
    NEGATIVE,
    PATIENT_KEY,
    PAXLOVID,
    POSITIVE,
)

INDICATION_TYPES = {
    "site": "string",
    PATIENT_KEY: "string",
    "index_date": "date",
    "index_type": "string",
    "index_result": "string",
    "enc_type": "string",
}
INDICATION_COLUMNS = list(INDICATION_TYPES)
INDICATION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in INDICATION_TYPES.items()
)

# The ``index_type`` values persisted in the indication table.
STORED_KINDS = (LAB, COVID_DX, PAXLOVID)

CodeSets = Mapping[str, Sequence[str]]


def get_test_codes(covid_tests: DataFrame, test_types: Sequence[str]) -> DataFrame:
    """Return the codes in the test lookup table that belong to any of ``test_types``."""
    return covid_tests.filter(F.col("test_type").isin(list(test_types))).select(
        "concept_code"
    )


def from_labs(labs: DataFrame, tests: DataFrame | Sequence[str]) -> DataFrame:
    """Build one indication per result of ``tests``, treating non-positive results as negative."""
    test_result = F.when(is_positive_result(), POSITIVE).otherwise(NEGATIVE)
    matched_labs = filter_by_codes(labs, "lab_loinc", tests)
    return _select_indication_columns(
        matched_labs,
        index_date=F.col("result_date"),
        index_type=LAB,
        index_result=test_result,
    )


def from_diagnoses(diagnosis: DataFrame, code_sets: CodeSets) -> DataFrame:
    """Build one indication per diagnosis and matching code set, labelled with the set's name.

    The encounter type is kept only for ``covid_dx``, to distinguish inpatients from outpatients.
    """
    return _select_indication_columns(
        _label_by_code_set(diagnosis, "dx", code_sets),
        index_date=F.col("admit_date"),
        index_type=F.col("label"),
        enc_type=F.when(F.col("label") == COVID_DX, F.col("enc_type")),
    )


def from_prescriptions(
    prescribing: DataFrame, code_sets: CodeSets, earliest: date = PANDEMIC_START
) -> DataFrame:
    """Build indications from matching prescriptions with a valid start on or after ``earliest``.

    The cutoff is needed because the same drugs treated other illnesses before the pandemic.
    """
    labelled = _label_by_code_set(prescribing, "rxnorm_cui", code_sets)
    indications = _select_indication_columns(
        labelled, index_date=F.col("rx_start_date"), index_type=F.col("label")
    )
    return indications.filter(F.col("index_date") >= earliest)


def build_indications(
    kinds: Sequence[str],
    *,
    diagnosis: DataFrame | None = None,
    lab_result_cm: DataFrame | None = None,
    prescribing: DataFrame | None = None,
    tests: DataFrame | Sequence[str] = vocabulary.COVID_TEST_CODES,
) -> DataFrame:
    """Build and union indications of the requested kinds: ``diagnosis``, ``lab``, ``paxlovid``.

    Raises:
        ValueError: If ``kinds`` is empty or contains an unknown kind, or if a required input
            table is missing.
    """
    builders = {
        "diagnosis": (from_diagnoses, diagnosis, {COVID_DX: vocabulary.COVID_CODES}),
        "lab": (from_labs, lab_result_cm, tests),
        "paxlovid": (
            from_prescriptions,
            prescribing,
            {PAXLOVID: vocabulary.PAXLOVID_CODES},
        ),
    }
    if not kinds or not set(kinds) <= builders.keys():
        raise ValueError(
            f"Choose one or more kinds from {list(builders)}, not {list(kinds)}"
        )
    selected = {kind: builders[kind] for kind in kinds}
    missing_inputs = [kind for kind, (_, table, _) in selected.items() if table is None]
    if missing_inputs:
        raise ValueError(f"No input table was given for {missing_inputs}")
    return union_all(build(table, codes) for build, table, codes in selected.values())


def filter_to_period(
    df: DataFrame,
    period: Period,
    *,
    day: str = "index_date",
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Keep rows with a non-null patient key and a date within ``period``."""
    return df.filter(F.col(patient).isNotNull() & in_period(day, period))


def is_negative_lab() -> Column:
    """Return true for a negative lab test and false otherwise, including for a null result."""
    return F.col("index_type").eqNullSafe(LAB) & F.col("index_result").eqNullSafe(
        NEGATIVE
    )


def is_infection() -> Column:
    """Return true for direct evidence of infection: a COVID-19 diagnosis or a positive test."""
    return (F.col("index_type") == COVID_DX) | (F.col("index_result") == POSITIVE)


def prescription_date() -> Column:
    """Return the prescription's start date if valid, falling back to its order date."""
    return F.coalesce(strict_date("rx_start_date"), "rx_order_date")


def _label_by_code_set(df: DataFrame, code_col: str, code_sets: CodeSets) -> DataFrame:
    """Emit each row once per matching code set, with the set's ``label``, in a single scan."""
    matched = filter_by_codes(df, code_col, sorted(set().union(*code_sets.values())))
    if len(code_sets) == 1:
        return matched.withColumn("label", F.lit(*code_sets))
    labels = [
        F.when(F.col(code_col).isin(list(codes)), label)
        for label, codes in code_sets.items()
    ]
    return matched.withColumn("label", F.explode(F.array(*labels))).dropna(
        subset="label"
    )


def _select_indication_columns(df: DataFrame, **values: Column | str) -> DataFrame:
    """Select and cast to the indication schema, filling unspecified columns with null."""
    values = {"site": F.col("site"), PATIENT_KEY: F.col(PATIENT_KEY), **values}
    columns = (F.lit(values.get(name)).alias(name) for name in INDICATION_COLUMNS)
    return conform(df.select(*columns), INDICATION_TYPES)
