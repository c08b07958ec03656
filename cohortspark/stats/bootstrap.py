"""Bootstrap confidence intervals for the mean of a count."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def bootstrap_means(
    patients_df: DataFrame,
    group_column: str,
    value_column: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute each group's patient count, and the mean and 95% CI of a low-cardinality column.

    Sampling n of a group's patients with replacement is equivalent to a multinomial draw from the
    group's histogram. Spark therefore only counts each value, and resampling cost is independent
    of n.
    """

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(value_column)
        group_key = histogram[group_column].iloc[0]
        values = histogram[value_column].to_numpy()
        counts = histogram["count"].to_numpy()
        sample_size = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32(str(group_key).encode())])
        means = (
            rng.multinomial(sample_size, counts / sample_size, num_resamples)
            @ values
            / sample_size
        )
        ci_low, ci_high = np.percentile(means, [2.5, 97.5])
        return pd.DataFrame(
            [(group_key, sample_size, counts @ values / sample_size, ci_low, ci_high)]
        )

    group_type = patients_df.schema[group_column].dataType.simpleString()
    schema = f"{group_column} {group_type}, patients bigint, mean double, ci_low double, ci_high double"
    return (
        patients_df.groupBy(group_column, value_column)
        .count()
        .groupBy(group_column)
        .applyInPandas(compute_interval, schema)
    )
