"""Expressions that classify an event by its offset in days from the patient's index date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.values import ColumnOrName, as_column

NEW, ABSENT, PREEXISTING = 1, 0, -1


def is_in_analysis_window(
    offset: ColumnOrName,
    window: OnsetWindow = DEFAULT_WINDOW,
    *,
    count_edges: bool = False
) -> Column:
    """Return true if the offset is outside the blackout period and no later than the horizon.

    If ``count_edges`` is set, the first and last blackout days are also included, as in the
    patient-by-category matrices.
    """
    offset = as_column(offset)
    edge_days = int(count_edges)
    in_blackout = offset.between(
        window.blackout_start + edge_days, window.blackout_end - edge_days
    )
    return ~in_blackout & (offset <= window.horizon)


def is_post_acute(offset: ColumnOrName, window: OnsetWindow = DEFAULT_WINDOW) -> Column:
    """Return true if the offset is after the blackout period and no later than the horizon."""
    return as_column(offset).between(window.blackout_end + 1, window.horizon)


def onset_status(
    first_offset: ColumnOrName, window: OnsetWindow = DEFAULT_WINDOW
) -> Column:
    """Return 1 if first recorded after the blackout, -1 if before it, and 0 if during it or null."""
    first_offset = as_column(first_offset)
    return (
        F.when(first_offset > window.blackout_end, NEW)
        .when(first_offset < window.blackout_start, PREEXISTING)
        .otherwise(ABSENT)
    )
