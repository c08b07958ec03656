"""Schema normalization across sites, using a shared registry of column types."""

from collections.abc import Iterable, Mapping
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from cohortspark.functions.codes import patient_key
from cohortspark.functions.dates import strict_date, utc_date
from cohortspark.functions.values import quoted
from cohortspark.runtime import union_all
from cohortspark.vocabulary import PATIENT_KEY

TypeRegistry = Mapping[str, str]

# PCORnet code and label columns. These remain strings even when their values look numeric.
TEXT_COLUMNS = """
    syn_pt_id site race hispanic sex
    enc_type discharge_status discharge_disposition payer_type_*
    dx dx_type dx_source px index_type index_result flu_type
    obsgen_type obsgen_code obsgen_result_qual obsgen_result_text
    rxnorm_* atc_* lab_loinc result_qual result_modifier vx_code
""".split()

# Maps a column name or glob pattern to a Spark type. The first matching entry is used.
COLUMN_TYPES: TypeRegistry = {
    "*_date": "date",
    "address_period_start": "date",
    "result_num": "float",
    "obsgen_result_num": "float",
    "index_to_admit": "int",
    "days_from_index": "int",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
}


def with_patient_key(df: DataFrame) -> DataFrame:
    """Add ``syn_pt_id`` if it is missing and both ``site`` and ``patid`` are present."""
    columns = df.columns
    if PATIENT_KEY in columns or not {"site", "patid"} <= set(columns):
        return df
    return df.withColumn(PATIENT_KEY, patient_key())


def conform(df: DataFrame, registry: TypeRegistry = COLUMN_TYPES) -> DataFrame:
    """Replace ``patid`` with ``syn_pt_id`` and cast the registered columns, keeping every row.

    Values that fail to cast become null. Unregistered columns pass through unchanged, and
    registry entries for missing columns are ignored. The operation is idempotent.
    """
    keyed_df = _replace_patid_with_key(df)
    return keyed_df.select(
        *(
            _cast_to_registered_type(field, registry).alias(field.name)
            for field in keyed_df.schema
        )
    )


def build_conversion_report(
    df: DataFrame, registry: TypeRegistry = COLUMN_TYPES
) -> DataFrame:
    """Report each conformed column's type, non-null count and number of failed casts."""
    keyed_df = _replace_patid_with_key(df)
    conformed_types = dict(conform(df, registry).dtypes)
    column_stats = []
    for field in keyed_df.schema:
        non_null_count = F.count(_cast_to_registered_type(field, registry))
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(conformed_types[field.name]).alias("data_type"),
                non_null_count.alias("filled_rows"),
                (F.count(quoted(field.name)) - non_null_count).alias("lost_values"),
            )
        )
    return keyed_df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Return the union of the schemas' columns, widening conflicting types to a common type."""
    types_by_column: dict[str, set[DataType]] = {}
    for schema in schemas:
        for field in schema:
            types_by_column.setdefault(field.name, set()).add(field.dataType)
    return StructType(
        [
            StructField(name, _find_common_type(types))
            for name, types in types_by_column.items()
        ]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (quoted(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by name, allowing for missing columns and differing order or types."""
    if len(dfs) == 1:
        return dfs[0]
    schema = merge_schemas(df.schema for df in dfs)
    return union_all(align_to_schema(df, schema) for df in dfs)


def _replace_patid_with_key(df: DataFrame) -> DataFrame:
    keyed_df = with_patient_key(df)
    return keyed_df.drop("patid") if PATIENT_KEY in keyed_df.columns else keyed_df


def _cast_to_registered_type(field: StructField, registry: TypeRegistry) -> Column:
    column = quoted(field.name)
    source_type = field.dataType.simpleString()
    target_type = next(
        (registry[pattern] for pattern in registry if fnmatchcase(field.name, pattern)),
        source_type,
    )
    if target_type == source_type:
        return column
    if target_type == "date" and source_type == "timestamp":
        return utc_date(column)
    if target_type == "date" and source_type != "timestamp_ntz":
        return strict_date(column)
    if target_type in ("int", "bigint") and source_type == "string":
        # Cast via decimal: exports often write integers as "45.0", which a direct cast rejects.
        return column.try_cast("decimal(38, 9)").try_cast(target_type)
    return column.try_cast(target_type)


def _find_common_type(types: set[DataType]) -> DataType:
    types = types - {NullType()}
    if len(types) == 1:
        return next(iter(types))
    if types and all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if types and types <= {ShortType(), IntegerType(), FloatType(), DoubleType()}:
        return DoubleType()
    return StringType()
