"""Change detection between two runs that produce the same dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY

FINDING_KEYS = [PATIENT_KEY, CATEGORY_COL]
FINDING_SCHEMA = f"{PATIENT_KEY} string, {CATEGORY_COL} string, days_incidence int, date_incidence date"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def content_digest(df: DataFrame) -> Column:
    """Build an aggregate checksum sensitive to values, nulls and duplicates, but not row order."""
    hash_inputs = [
        expr for name in df.columns for expr in (quoted(name).isNull(), quoted(name))
    ]
    hash_sum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    return F.md5(F.concat_ws(" ", F.count("*"), hash_sum))


def diff_findings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of incident conditions."""

    def select_onset_as(findings: DataFrame, alias: str) -> DataFrame:
        onset = F.struct(
            F.col("days_incidence").alias("days"), F.col("date_incidence").alias("date")
        )
        return findings.select(*FINDING_KEYS, onset.alias(alias))

    change_type = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return (
        select_onset_as(old_df, "old")
        .join(select_onset_as(new_df, "new"), FINDING_KEYS, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *FINDING_KEYS,
            change_type.alias("change_type"),
            F.col("old.days").alias("old_days"),
            F.col("old.date").alias("old_date"),
            F.col("new.days").alias("new_days"),
            F.col("new.date").alias("new_date"),
        )
    )
