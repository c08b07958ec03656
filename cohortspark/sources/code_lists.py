"""Loaders for manually maintained code lists: the outcome definition and comorbidity mapping."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import fill_null, quoted
from cohortspark.vocabulary import CATEGORY_COL


@dataclass(frozen=True)
class DefinitionHeaders:
    """Column names of an outcome definition. If ``stringent`` is None, all rows are stringent."""

    code: str = "icd_10_cm_code_clean"
    category: str = "pasc"
    simple_name: str = "pasc_name_simple"
    stringent: str | None = "selected_stringent"

    def missing_from(self, columns: list[str]) -> list[str]:
        return [
            name for name in astuple(self) if name is not None and name not in columns
        ]


# Headers of the source table, the original spreadsheet, and an already loaded definition.
KNOWN_HEADERS = (
    DefinitionHeaders(),
    DefinitionHeaders(
        "ICD-10-CM Code_clean", "pasc", "PASC Name Simple", "selected stringent"
    ),
    DefinitionHeaders("i10_code", CATEGORY_COL, "pasc_name_simple", "is_stringent"),
    DefinitionHeaders("i10_code", CATEGORY_COL, "pasc_name_simple", None),
)


def load_definition(
    df: DataFrame,
    headers: DefinitionHeaders | None = None,
    *,
    stringent_only: bool = True,
) -> DataFrame:
    """Standardize the column names of an outcome definition.

    Args:
        df: The raw definition, with one row per code and category.
        headers: The input column names. Defaults to the closest match in ``KNOWN_HEADERS``.
        stringent_only: Keep only the rows flagged as stringent.

    Returns:
        ``i10_code``, ``ccsr_category``, ``pasc_name_simple`` and ``is_stringent``, followed by
        any remaining input columns, which can be used as alternative groupings.

    Raises:
        ValueError: If a required column is missing.
    """
    columns = df.columns
    headers = headers or min(
        KNOWN_HEADERS, key=lambda candidate: len(candidate.missing_from(columns))
    )
    source_columns = {
        "i10_code": headers.code,
        CATEGORY_COL: headers.category,
        "pasc_name_simple": headers.simple_name,
    }
    flag_columns = [headers.stringent] if stringent_only and headers.stringent else []
    _require_columns(
        df, [*source_columns.values(), *flag_columns], "outcome definition"
    )
    is_stringent = (
        _is_flag_set(headers.stringent) if headers.stringent in columns else F.lit(True)
    )
    replaced_columns = {
        *source_columns,
        *source_columns.values(),
        headers.stringent,
        "is_stringent",
    }
    definition_df = df.select(
        *(quoted(header).alias(name) for name, header in source_columns.items()),
        fill_null(is_stringent, False).alias("is_stringent"),
        *(quoted(name) for name in columns if name not in replaced_columns),
    )
    return definition_df.filter("is_stringent") if stringent_only else definition_df


def load_prefix_mapping(df: DataFrame) -> DataFrame:
    """Return a comorbidity mapping with numeric ``ordinal`` and ``score`` columns.

    Row order is significant. A mapping without an ``ordinal`` column must come from a single
    file, and its rows are numbered in file order.
    """
    _require_columns(df, ["category", "score", "dx_clean"], "comorbidity mapping")
    if "ordinal" not in df.columns:
        if len(df.inputFiles()) != 1:
            raise ValueError(
                "A mapping that is not a single file needs an ordinal column"
            )
        df = df.withColumn("ordinal", F.monotonically_increasing_id())
    return df.withColumns(
        {
            "ordinal": F.col("ordinal").cast("bigint"),
            "score": _parse_number("score").cast("int"),
        }
    )


def _parse_number(column: str) -> Column:
    """Parse a column as double, since spreadsheet exports write 1 as either "1" or "1.0"."""
    return quoted(column).try_cast("double")


def _is_flag_set(column: str) -> Column:
    return (_parse_number(column) == 1) | (quoted(column).cast("string") == "true")


def _require_columns(
    df: DataFrame, required_columns: list[str], description: str
) -> None:
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The {description} lacks the columns {missing}; it has {df.columns}"
        )
