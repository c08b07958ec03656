"""Harmonised demographics and the patient-level analysis file derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.bands import age_band
from cohortspark.functions.dates import age_years
from cohortspark.functions.demographics import (
    ethnicity_label,
    race_ethnicity,
    race_label,
    sex_label,
)
from cohortspark.functions.values import ColumnOrName
from cohortspark.operators.skew import salted_join
from cohortspark.vocabulary import PATIENT_KEY

DEMOGRAPHIC_COLUMNS = ("birth_date", "sex", "race", "hispanic")

# Patient attributes used as report dimensions and model covariates.
TRAIT_COLUMNS = ("site", "sex", "race_ethnicity", "age_as_of_index_group")


def recode_demographics(
    demographic: DataFrame,
    *,
    sex: str = "sex",
    race: str = "race",
    ethnicity: str = "hispanic",
) -> DataFrame:
    """Replace the sex, race and ethnicity codes with their labels."""
    return demographic.withColumns(
        {
            sex: sex_label(sex),
            race: race_label(race),
            ethnicity: ethnicity_label(ethnicity),
        }
    )


def with_age(df: DataFrame, as_of: ColumnOrName, age_col: str) -> DataFrame:
    """Add the age on the ``as_of`` date as ``age_col``, and its band as ``{age_col}_group``."""
    age_df = df.withColumn(age_col, age_years("birth_date", as_of))
    return age_df.withColumn(f"{age_col}_group", age_band(age_col))


def clean(demographic: DataFrame, today: date | None = None) -> DataFrame:
    """Recode demographics and add the current age, age band and combined race and ethnicity."""
    age_df = with_age(
        recode_demographics(demographic),
        F.lit(today or date.today()),
        "age_as_of_today",
    )
    return age_df.withColumn("race_ethnicity", race_ethnicity())


def with_demographics_at_index(
    patients: DataFrame, today: date | None = None
) -> DataFrame:
    """Apply ``clean`` and add the age at the index date. Requires an ``index_date`` column."""
    return with_age(clean(patients, today), "index_date", "age_as_of_index")


def flat_file(
    outcomes: DataFrame,
    demographic: DataFrame,
    today: date | None = None,
    patient: str = PATIENT_KEY,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Build the analysis file by joining all demographic rows of cohort patients to outcomes.

    Args:
        outcomes: The index table with outcome columns; see ``onsets.with_patient_outcomes``.
        demographic: Raw or already cleaned rows. Patients with no demographic row are dropped.
        heavy: Skewed patient keys. Detected with a scan if not provided.
    """
    demographic_df = demographic.select(patient, *DEMOGRAPHIC_COLUMNS)
    joined_df = salted_join(demographic_df, outcomes, patient, heavy=heavy)
    return with_demographics_at_index(joined_df, today).select(
        "site",
        patient,
        "index_date",
        "sex",
        "race_ethnicity",
        "birth_date",
        "age_as_of_today",
        "age_as_of_today_group",
        "age_as_of_index",
        "age_as_of_index_group",
        "pasc_yn",
        "subphenotype_name",
        "subphenotype_days",
        "subphenotype_interval",
    )
