"""Jobs that apply the code lists to all diagnoses, regardless of cohort membership."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import lookups
from cohortspark.sources.code_lists import (
    DefinitionHeaders,
    load_definition,
    load_prefix_mapping,
)
from cohortspark.sources.tables import TableInput, Tables
from cohortspark.vocabulary import CATEGORY_COL, PATIENT_KEY

DIAGNOSIS_COLUMNS = ("site", PATIENT_KEY, "diagnosisid", "admit_date", "dx")


def outcome_definition(
    spark: SparkSession,
    data_dir: str,
    *,
    definition: TableInput = None,
    headers: DefinitionHeaders | None = None,
    stringent_only: bool = True,
) -> DataFrame:
    """Load the outcome definition and label each code with its organ system and chart colour.

    ``headers`` gives the column names for a spreadsheet with a different layout. Rows are kept as
    entered, including missing values and duplicates, so the spreadsheet's maintainer can see them.
    """
    tables = Tables(spark, data_dir, given={"pasc_definition": definition})
    codes = load_definition(
        tables["pasc_definition"], headers, stringent_only=stringent_only
    )
    labeled_codes = codes.select("i10_code", CATEGORY_COL, "pasc_name_simple")
    return lookups.with_organ_system(labeled_codes, tables["system_crosswalk"])


def code_set_filter(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Keep the diagnoses whose code is in the stringent outcome definition."""
    tables = Tables(spark, data_dir, sites)
    codes = load_definition(tables["pasc_definition"]).select("i10_code")
    return lookups.filter_by_codes(tables["diagnosis"], "dx", codes).select(
        *DIAGNOSIS_COLUMNS
    )


def tag_category(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per diagnosis and outcome category that contains its code."""
    return _load_categorized_diagnoses(Tables(spark, data_dir, sites)).select(
        *DIAGNOSIS_COLUMNS, CATEGORY_COL
    )


def category_crosswalk(
    spark: SparkSession, data_dir: str, *, sites: Sequence[str] | None = None
) -> DataFrame:
    """Count diagnoses per category and add the organ system, to reveal gaps in the crosswalk."""
    tables = Tables(spark, data_dir, sites)
    counts = (
        _load_categorized_diagnoses(tables)
        .groupBy(CATEGORY_COL)
        .agg(F.count("*").alias("diagnoses"))
    )
    return lookups.with_organ_system(counts, tables["system_crosswalk"])


def prefix_categorize(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: TableInput = None,
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each patient's distinct codes to comorbidity categories by first matching prefix.

    No date or cohort filter is applied. The output includes the matched prefix to help debug
    unexpected scores.
    """
    tables = Tables(spark, data_dir, sites, {"charlson_mapping": mapping})
    codes = tables["diagnosis"].select(PATIENT_KEY, "dx").dropna()
    return lookups.match_prefixes(
        codes, load_prefix_mapping(tables["charlson_mapping"])
    ).distinct()


def ari_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: TableInput = None,
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Select the diagnoses of acute respiratory infections and add their descriptions.

    A code found in several vocabularies uses its ICD-10-CM name, so the join never duplicates rows.
    """
    tables = Tables(spark, data_dir, sites, {"ari_mapping": mapping})
    ari_diagnoses = lookups.join_code_descriptions(
        tables["diagnosis"], tables["ari_mapping"]
    )
    return ari_diagnoses.select(*DIAGNOSIS_COLUMNS, "vocabulary_id", "concept_name")


def _load_categorized_diagnoses(tables: Tables) -> DataFrame:
    return lookups.tag_categories(
        tables["diagnosis"], load_definition(tables["pasc_definition"])
    )
