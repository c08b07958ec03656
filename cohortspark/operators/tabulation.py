"""Exact patient counts with subtotals."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import fill_null
from cohortspark.runtime import create_local_dataframe, union_all
from cohortspark.vocabulary import PATIENT_KEY

TOTAL_LABEL = "All"


def build_patient_cube(
    df: DataFrame, dimensions: Sequence[str], patient_col: str = PATIENT_KEY
) -> DataFrame:
    """Count distinct ``patients`` for every subset of the dimensions, with null marking a subtotal.

    Rows with a null dimension are dropped. A plain cube would shuffle every patient once per
    grouping set. Instead, patients with the same set of cells are pre-aggregated into profiles.
    Only those few profiles are expanded, and each counts once in every subtotal it belongs to.
    """
    profiles = (
        df.select(patient_col, *dimensions)
        .dropna()
        .distinct()
        .groupBy(patient_col)
        .agg(F.sort_array(F.collect_list(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .count()
        # Key each profile by a hash to avoid repeating a long array of cells in every row.
        .withColumn("profile", F.sha2(F.to_json("cells"), 256))
    )
    subsets = (
        subset
        for n in range(len(dimensions) + 1)
        for subset in combinations(dimensions, n)
    )
    profile_subtotals = (
        profiles.select("profile", "count", F.inline("cells"))
        .groupingSets(
            [["profile", *subset] for subset in subsets], "profile", *dimensions
        )
        .agg(F.max("count").alias("count"))
    )
    return profile_subtotals.groupBy(*dimensions).agg(F.sum("count").alias("patients"))


def crosstab(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    headers: Mapping[object, str],
    total_header: str = TOTAL_LABEL,
    patient_col: str = PATIENT_KEY,
) -> DataFrame:
    """Count distinct patients by two columns, with a total row (``is_total``) and a total column.

    Totals are distinct counts rather than sums, and a cell without patients is null.

    Args:
        headers: Maps each value of ``pivot_col`` to the name of its output column.
    """
    all_headers = {**headers, None: total_header}
    total_row = create_local_dataframe(df.sparkSession, [(None,)], "patients bigint")
    return (
        build_patient_cube(df, [row_col, pivot_col], patient_col)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy(
            fill_null(F.col(row_col).cast("string"), TOTAL_LABEL).alias(row_col),
            F.col(row_col).isNull().alias("is_total"),
        )
        .agg(
            *(
                _get_cube_count(pivot_col, value).alias(header)
                for value, header in all_headers.items()
            )
        )
    )


def build_status_crosstab(df: DataFrame, by: str) -> DataFrame:
    """Cross-tabulate a column against long-COVID status."""
    return crosstab(df, by, "pasc_yn", {0: "pasc_0", 1: "pasc_1"}, "pasc_all")


def compute_outcome_rates(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute patient counts, long-COVID counts and rates for every subset of the dimensions."""
    return (
        build_patient_cube(df, [*dimensions, "pasc_yn"])
        .groupBy(*dimensions)
        .agg(
            _get_cube_count("pasc_yn", None).alias("patients"),
            fill_null(_get_cube_count("pasc_yn", 1), 0).alias("pasc_patients"),
        )
        .withColumn("pasc_share", F.col("pasc_patients") / F.col("patients"))
    )


def summarize_characteristics_by_outcome(
    patients: DataFrame, characteristics: Sequence[str]
) -> DataFrame:
    """Compute each value's count and proportion among patients with and without long COVID."""
    string_cols = [F.col(name).cast("string") for name in characteristics]
    counts = (
        patients.select("pasc_yn", *string_cols)
        .unpivot("pasc_yn", list(characteristics), "characteristic", "value_label")
        .groupBy("characteristic", "value_label")
        .agg(
            F.count_if(F.col("pasc_yn") == 1).alias("patients_pasc"),
            F.count_if(F.col("pasc_yn") == 0).alias("patients_other"),
        )
    )
    for arm in ("pasc", "other"):
        arm_total = F.sum(f"patients_{arm}").over(Window.partitionBy("characteristic"))
        counts = counts.withColumn(
            f"share_{arm}", F.try_divide(f"patients_{arm}", arm_total)
        )
    return counts


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct patients and sites, per site and overall (null site)."""
    patient_row_counts = union_all(
        table.groupBy("site", PATIENT_KEY).count().withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    # A key with a single underscore can only come from one site, so it needs no distinct count.
    may_span_sites = F.col(PATIENT_KEY).like(r"%\_%\_%")
    patient_count = F.count_if(~may_span_sites) + F.count_distinct(
        F.when(may_span_sites, F.col(PATIENT_KEY))
    )
    grouped = patient_row_counts.groupingSets(
        [["table_name", "site"], ["table_name"]], "table_name", "site"
    )
    counts = grouped.agg(
        F.sum("count").alias("row_count"), patient_count.alias("patient_count")
    )
    table_names = create_local_dataframe(
        patient_row_counts.sparkSession, zip(tables), "table_name string"
    )
    site_count = F.count("site").over(Window.partitionBy("table_name"))
    return (
        table_names.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn(
            "site_count", F.when(F.col("site").isNull(), site_count).otherwise(1)
        )
    )


def compute_attrition(patients: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count patients who pass each step and all earlier steps, per site and overall (null site).

    Args:
        patients: One row per patient, with the array ``sites`` and a flag named after each step.
    """
    passed, counts = F.lit(True), []
    for step in steps:
        passed &= F.col(step)
        counts.append(F.count_if(passed).alias(step))
    sites_with_overall = F.explode(F.array_append("sites", F.lit(None).cast("string")))
    overall_row = create_local_dataframe(
        patients.sparkSession, [(None,)], "site string"
    )
    return (
        patients.select(sites_with_overall.alias("site"), *steps)
        .unionByName(overall_row, allowMissingColumns=True)
        .groupBy("site")
        .agg(*counts)
    )


def _get_cube_count(dimension: str, value: object) -> Column:
    """Return the patient cube's count for ``value``, or the dimension's subtotal if it is None."""
    return F.max(F.when(F.col(dimension).eqNullSafe(value), F.col("patients")))
