"""Expressions that bin numeric values into labelled bands."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.values import ColumnOrName, as_column, fill_null

# Each dict maps a band's inclusive lower bound to its label.
AGE_BANDS = {
    0: "<1",
    1: "1-4",
    5: "5-9",
    10: "10-15",
    16: "16-20",
    21: "21-35",
    36: "36-45",
    46: "46-55",
    56: "56-65",
    66: "66+",
}
CHARLSON_BANDS = {0: "0", 1: "1-3", 4: "4+"}
CHARLSON_AGE_POINTS = {float("-inf"): 0, 50: 1, 60: 2, 70: 3, 80: 4}

ONSET_INTERVAL_DAYS = 30
UNKNOWN_AGE = "unknown"
MISSING_AGE_POINTS = -111


def assign_band(value: ColumnOrName, bands: Mapping[float, object]) -> Column:
    """Return the label of the band containing the value, or null if it is below all bands."""
    value = as_column(value)
    (top_bound, label), *lower_bands = sorted(bands.items(), reverse=True)
    band_expr = F.when(value >= top_bound, label)
    for lower_bound, label in lower_bands:
        band_expr = band_expr.when(value >= lower_bound, label)
    return band_expr


def age_band(age: ColumnOrName) -> Column:
    """Return the age band after rounding to the nearest year (round half to even)."""
    return fill_null(assign_band(F.rint(_nan_to_null(age)), AGE_BANDS), UNKNOWN_AGE)


def build_onset_bands(window: OnsetWindow = DEFAULT_WINDOW) -> dict[int, str]:
    """Build bands from the last blackout day to the horizon, split at multiples of 30 days."""
    boundaries = range(0, window.horizon, ONSET_INTERVAL_DAYS)
    starts = [
        window.blackout_end,
        *(day for day in boundaries if day > window.blackout_end),
    ]
    closed_bands = {
        start: f"{start}-{next_start - 1}" for start, next_start in pairwise(starts)
    }
    return closed_bands | {starts[-1]: f"{starts[-1]}+"}


def onset_interval(days: ColumnOrName, window: OnsetWindow = DEFAULT_WINDOW) -> Column:
    """Return the onset interval label, or null for onsets before the last blackout day."""
    return assign_band(days, build_onset_bands(window))


def charlson_band(score: ColumnOrName) -> Column:
    """Return the band for a Charlson comorbidity score, or null if the score is negative."""
    return assign_band(score, CHARLSON_BANDS)


def charlson_age_points(age: ColumnOrName) -> Column:
    """Return one point per decade from age 50, or a negative sentinel if the age is missing."""
    return fill_null(
        assign_band(_nan_to_null(age), CHARLSON_AGE_POINTS), MISSING_AGE_POINTS
    )


def _nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))
