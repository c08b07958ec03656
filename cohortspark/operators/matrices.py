"""Reshape patient-by-category data between long format (processing) and wide format (output)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_WINDOW, OnsetWindow
from cohortspark.functions.offsets import onset_status
from cohortspark.functions.values import quoted
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY


def column_names(
    categories: Sequence[str], reserved: Sequence[str] = (PATIENT_KEY,)
) -> list[str]:
    """Return a column name per category, adding a numeric suffix on case-insensitive collisions."""
    used_names = {name.lower() for name in (*reserved, "")}
    names = []
    for category in categories:
        name, suffix = category, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{category} ({suffix})"
        used_names.add(name.lower())
        names.append(name)
    return names


def to_wide(
    long_df: DataFrame,
    value_col: str,
    categories: Sequence[str],
    *,
    category: str = CATEGORY_COL,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Pivot sparse long-format data to one row per patient and one column per given category."""
    category_map = F.map_from_entries(F.collect_list(F.struct(category, value_col)))
    patient_maps = long_df.groupBy(patient).agg(category_map.alias("cells"))
    names = column_names(categories, [patient])
    return patient_maps.select(
        patient,
        *(
            F.try_element_at("cells", F.lit(key)).alias(name)
            for key, name in zip(categories, names, strict=True)
        ),
    )


def to_long(
    matrix: DataFrame,
    value_col: str,
    categories: Sequence[str] | None = None,
    *,
    category: str = CATEGORY_COL,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Unpivot a matrix to long format, keeping nulls; ``categories`` defaults to column names."""
    names = [name for name in matrix.columns if name != patient]
    labels = F.lit(list(categories or names)).cast("array<string>")
    values = F.array(*map(quoted, names)) if names else F.array().cast("array<int>")
    exploded = matrix.select(patient, F.posexplode(values).alias("position", value_col))
    return exploded.select(
        patient, labels[F.col("position")].alias(category), value_col
    )


def mark_earliest(
    first_occurrences: DataFrame,
    category: str = CATEGORY_COL,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Flag each patient's earliest row with ``is_earliest``, breaking ties by category name."""
    patient_window = Window.partitionBy(patient).orderBy("first_date", category)
    return first_occurrences.withColumn(
        "is_earliest", F.row_number().over(patient_window) == 1
    )


def status_matrix(
    offset_matrix: DataFrame,
    window: OnsetWindow = DEFAULT_WINDOW,
    patient: str = PATIENT_KEY,
) -> DataFrame:
    """Convert a matrix of first offsets to statuses: 1 (new), -1 (pre-existing) or 0 (neither)."""
    names = [name for name in offset_matrix.columns if name != patient]
    statuses = (onset_status(quoted(name), window).alias(name) for name in names)
    return offset_matrix.select(patient, *statuses)
