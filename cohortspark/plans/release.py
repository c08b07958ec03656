"""Jobs that prepare results for release outside the network."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators.demographics import TRAIT_COLUMNS
from cohortspark.operators.disclosure import mask_small_cells, with_pseudonyms
from cohortspark.operators.onsets import align_events_to_index
from cohortspark.operators.ordering import deduplicate_by_range
from cohortspark.operators.quality import PLACEHOLDER_DATE
from cohortspark.operators.skew import heavy_keys
from cohortspark.plans.analysis import outcome_cube
from cohortspark.plans.study import Study
from cohortspark.runtime import materialize, resolve_output_folder
from cohortspark.sources.conform import union_by_name
from cohortspark.sources.files import save_table
from cohortspark.sources.tables import RECORD_ID_COLUMNS, Tables
from cohortspark.vocabulary import OFFSET_COL, PATIENT_KEY

# Maps each released table to its date column, code column and any additional value columns.
RELEASED_COLUMNS = {
    "diagnosis": ("admit_date", "dx"),
    "encounter": ("admit_date", "enc_type"),
    "lab_result_cm": ("result_date", "lab_loinc", "result_qual", "result_num"),
    "prescribing": ("rx_order_date", "rxnorm_cui"),
    "immunization": ("vx_admin_date", "vx_code"),
}
# Fallback if the caller passes no secret. Never persisted, so later processes cannot reproduce it.
PROCESS_SECRET = secrets.token_hex(32)


def releasable_outcome_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    small_limit: int = 10,
    folder: str | None = None,
) -> DataFrame:
    """Save the outcome cube with small-cell and complementary suppression applied.

    Complementary suppression masks cells from which a small count could be derived. Site-level
    cells are retained in preference to cross-site subtotals, and within each group, larger cells in
    preference to smaller ones. No cell is masked unnecessarily. The output table,
    ``released_outcome_cube``, does not record why a cell is masked.
    """
    masked = mask_small_cells(
        outcome_cube(spark, data_dir, design=design), TRAIT_COLUMNS, small_limit
    )
    # Sort by the dimensions so that a row's position in the file cannot leak its count.
    sorted_cube = masked.sort(*TRAIT_COLUMNS)
    return save_table(
        sorted_cube, resolve_output_folder(spark, folder), "released_outcome_cube"
    )


def deidentified_release(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    secret: str | None = None,
    max_shift_days: int = 365,
    folder: str | None = None,
    link_folder: str | None = None,
) -> DataFrame:
    """Pseudonymize and save the cohort's current records, shifting each patient's dates back.

    ``folder/released_records`` contains no patient IDs, sites, record IDs or original dates. The
    link table ``link_folder/release_links`` allows re-identification and must be stored separately.
    The returned rows contain both original and de-identified values, for auditing.
    The same ``secret`` gives a patient the same pseudonym and date shift in every release. Keys
    derived from it appear in the query plan, so protect Spark's event logs like the link table.
    """
    folder = resolve_output_folder(spark, folder)
    link_folder = resolve_output_folder(spark, link_folder)
    if f"{link_folder.rstrip('/')}/".startswith(f"{folder.rstrip('/')}/"):
        raise ValueError(
            "The link table must not lie inside the folder that is released"
        )
    study = Study(spark, data_dir, design)
    secret_key = (secret or PROCESS_SECRET).encode()
    index = materialize(with_pseudonyms(study.index, secret_key, max_shift_days))
    save_table(
        index.select(PATIENT_KEY, "release_id", "shift_days"),
        link_folder,
        "release_links",
    )

    # The placeholder date is publicly known, so shifting it would reveal the patient's date shift.
    has_valid_date = (F.col("event_date") > PLACEHOLDER_DATE) & (
        F.col("event_date") <= design.period.end
    )
    current_records = union_by_name(
        [_get_current_records(study.tables, name) for name in RELEASED_COLUMNS]
    )
    aligned = align_events_to_index(
        current_records.filter(has_valid_date),
        index,
        carry=["release_id", "shift_days"],
        day="event_date",
        heavy=study.heavy or heavy_keys(study.tables["diagnosis"], PATIENT_KEY),
    )
    shifted_date = F.date_sub("event_date", "shift_days").alias("shifted_date")
    audit_df = materialize(
        aligned.select(*current_records.columns, OFFSET_COL, "release_id", shifted_date)
    )
    release_df = audit_df.drop(PATIENT_KEY, "event_date")
    # Re-sort the rows, since the source order would still group them by site and patient ID.
    sort_cols = ["release_id", *release_df.drop("release_id").columns]
    # Without an explicit partition count, Spark coalesces a skewed patient's range partitions,
    # which are small only when compressed.
    num_partitions = max(audit_df.rdd.getNumPartitions(), 1)
    sorted_df = release_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    save_table(sorted_df, folder, "released_records")
    return audit_df


def _get_current_records(tables: Tables, table_name: str) -> DataFrame:
    date_col, code_col, *value_cols = RELEASED_COLUMNS[table_name]
    record_keys = ["site", RECORD_ID_COLUMNS[table_name]]
    versions = tables[table_name].select(
        *record_keys, "loaded_at", PATIENT_KEY, date_col, code_col, *value_cols
    )
    return deduplicate_by_range(versions, record_keys).select(
        PATIENT_KEY,
        F.lit(table_name).alias("table_name"),
        F.col(date_col).alias("event_date"),
        F.col(code_col).alias("code"),
        *value_cols,
    )
