"""Raking (iterative proportional fitting): weight a cohort to match a population's margins."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortspark.runtime import create_local_dataframe, materialize

MAX_LOCAL_CELLS = 100_000


def compute_raking_weights(
    population_df: DataFrame,
    member_col: str,
    margins: Sequence[str],
    num_iterations: int,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Return the rows flagged by ``member_col``, with their ``weight`` after ``num_iterations``.

    Null is treated as its own level. People with a level that no cohort member has cannot be
    represented and are excluded from the target totals.

    Patients in the same cell always get the same weight, so the fit runs on cell counts: on the
    driver for up to ``max_local_cells`` cells, and on the cluster otherwise.
    """
    keyed_df = materialize(population_df.withColumn("cell", F.struct(*margins)))
    cell_counts_df = keyed_df.groupBy("cell").agg(
        F.count_if(member_col).alias("members"), F.count("*").alias("people")
    )
    cell_rows = cell_counts_df.take(max_local_cells + 1)
    if len(cell_rows) <= max_local_cells:
        schema = cell_counts_df.select("cell").schema.add("weight", "double")
        weight_rows = _fit_in_memory(cell_rows, margins, num_iterations)
        weights_df = F.broadcast(
            create_local_dataframe(keyed_df.sparkSession, weight_rows, schema)
        )
    else:
        weights_df = _fit_distributed(cell_counts_df, margins, num_iterations)
    return keyed_df.filter(member_col).join(weights_df, "cell").drop("cell")


def _fit_in_memory(
    cell_rows: list[Row], margins: Sequence[str], num_iterations: int
) -> list[tuple]:
    """Fit the cell weights on the driver with NumPy.

    Arrays are indexed by cell. ``bincount(codes, x)[codes]`` sums x over cells with the same level.
    """
    member_counts = np.array([row.members for row in cell_rows], float)
    population_counts = np.array([row.people for row in cell_rows], float)
    margin_codes = [
        _factorize([row.cell[margin] for row in cell_rows]) for margin in margins
    ]
    for codes in margin_codes:
        population_counts[np.bincount(codes, member_counts)[codes] == 0] = 0
    nonempty_indices = np.flatnonzero(member_counts)
    targets = [
        (
            codes[nonempty_indices],
            np.bincount(codes, population_counts)[codes[nonempty_indices]],
        )
        for codes in margin_codes
    ]
    weights = np.ones(len(nonempty_indices))
    for codes, target in targets * num_iterations:
        weights *= (
            target
            / np.bincount(codes, weights * member_counts[nonempty_indices])[codes]
        )
    return [
        (cell_rows[i].cell.asDict(), weight)
        for i, weight in zip(nonempty_indices, weights, strict=True)
    ]


def _factorize(values: list) -> np.ndarray:
    code_by_value: dict = {}
    return np.array(
        [code_by_value.setdefault(value, len(code_by_value)) for value in values], int
    )


def _fit_distributed(
    cells_df: DataFrame, margins: Sequence[str], num_iterations: int
) -> DataFrame:
    """Fit the cell weights with window functions, truncating the lineage after each iteration."""
    margin_windows = {
        margin: Window.partitionBy(F.col("cell")[margin]) for margin in margins
    }
    for window in margin_windows.values():
        is_represented = F.sum("members").over(window) > 0
        cells_df = cells_df.withColumn(
            "people", F.when(is_represented, F.col("people")).otherwise(0)
        )
    targets = {
        f"{margin}_target": F.sum("people").over(w)
        for margin, w in margin_windows.items()
    }
    cells_df = cells_df.withColumns({**targets, "weight": F.lit(1.0)}).filter(
        F.col("members") > 0
    )
    for _ in range(num_iterations):
        for margin, window in margin_windows.items():
            weighted_total = F.sum(F.col("weight") * F.col("members")).over(window)
            cells_df = cells_df.withColumn(
                "weight", F.col("weight") * F.col(f"{margin}_target") / weighted_total
            )
        cells_df = materialize(cells_df)
    return cells_df.select("cell", "weight")
