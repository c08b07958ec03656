"""Binary covariates that flag events within a time window relative to the index date."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.onsets import align_event_days_to_index
from cohortspark.runtime import union_all
from cohortspark.vocabulary import (
    COVID_VACCINE_PREFIX,
    INPATIENT_TYPES,
    OFFSET_COL,
    PATIENT_KEY,
)


@dataclass(frozen=True)
class Exposure:
    """Events with a window of ``first`` to ``last`` days from the index date; None is unbounded."""

    events: DataFrame
    day: str
    first: int | None
    last: int

    def covers(self, offset: Column) -> Column:
        """Check whether a day offset from the index date is within the window, inclusive."""
        return (
            offset <= self.last
            if self.first is None
            else offset.between(self.first, self.last)
        )


def hospitalization_exposure(encounter: DataFrame) -> Exposure:
    """Define exposure as an inpatient admission from 1 day before to 16 days after the index."""
    admissions = encounter.filter(F.col("enc_type").isin(*INPATIENT_TYPES))
    return Exposure(admissions, "admit_date", -1, 16)


def early_treatment_exposure(drug_indications: DataFrame) -> Exposure:
    """Define exposure as a prescription starting 0 to 5 days after the index date."""
    return Exposure(drug_indications, "index_date", 0, 5)


def prior_vaccination_exposure(immunization: DataFrame) -> Exposure:
    """Define exposure as a COVID-19 vaccine dose at least 14 days before the index date."""
    doses = immunization.filter(F.col("vx_code").startswith(COVID_VACCINE_PREFIX))
    return Exposure(doses, "vx_admin_date", None, -14)


def with_exposure_flags(
    patients: DataFrame, index_df: DataFrame, exposures: Mapping[str, Exposure]
) -> DataFrame:
    """Add a non-null flag column per named exposure, using a single join to the index table."""
    events = union_all(
        exposure.events.select(
            PATIENT_KEY, F.lit(name).alias("exposure"), F.col(exposure.day).alias("day")
        )
        for name, exposure in exposures.items()
    )
    flags = [
        F.bool_or(
            (F.col("exposure") == name) & exposure.covers(F.col(OFFSET_COL))
        ).alias(name)
        for name, exposure in exposures.items()
    ]
    flags_df = (
        align_event_days_to_index(events, index_df, "exposure", day="day")
        .groupBy(PATIENT_KEY)
        .agg(*flags)
    )
    return patients.join(flags_df, PATIENT_KEY, "left").fillna(False, list(exposures))
