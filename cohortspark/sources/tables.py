"""Schemas and readers for the pooled dataset: a directory of Parquet tables covering all sites."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.sources.conform import conform, with_patient_key
from cohortspark.sources.files import load_table
from cohortspark.sources.filesystem import HadoopPath, read_parquet_columns

PATIENT_TABLE_SCHEMAS = {
    "demographic": """
        patid string, site string, birth_date date, sex string, race string, hispanic string,
        loaded_at timestamp""",
    "encounter": """
        encounterid bigint, site string, patid string, enc_type string, admit_date date,
        discharge_date date, discharge_status string, discharge_disposition string,
        payer_type_primary string, payer_type_secondary string, loaded_at timestamp""",
    "diagnosis": """
        diagnosisid bigint, site string, patid string, encounterid bigint, enc_type string,
        admit_date date, dx string, dx_type string, dx_source string, loaded_at timestamp""",
    "lab_result_cm": """
        lab_result_cm_id bigint, site string, patid string, lab_loinc string, result_date date,
        result_qual string, result_modifier string, result_num double, raw_result string,
        loaded_at timestamp""",
    "prescribing": """
        prescribingid bigint, site string, patid string, rxnorm_cui string, rxnorm_name string,
        atc_code string, atc_name string, rx_order_date date, rx_start_date string,
        rx_end_date date, loaded_at timestamp""",
    "immunization": """
        immunizationid bigint, site string, patid string, vx_code string, vx_admin_date date,
        vx_record_date date, loaded_at timestamp""",
    "death": "patid string, site string, death_date date, death_source string, loaded_at timestamp",
}
LOOKUP_SCHEMAS = {
    "covid_tests": "concept_code string, test_type string, concept_name string",
    "pasc_definition": """
        icd_10_cm_code_clean string, pasc string, pasc_name_simple string,
        selected_stringent int""",
    "system_crosswalk": "ccsr_category string, organ_system string, color string",
    "charlson_mapping": """
        ordinal bigint, category string, dx_type string, dx string, score int, dx_clean string""",
    "ari_mapping": "vocabulary_id string, concept_code string, concept_name string",
}
SCHEMAS = PATIENT_TABLE_SCHEMAS | LOOKUP_SCHEMAS

# The column that identifies a record within a site, for each event table.
RECORD_ID_COLUMNS = {
    "encounter": "encounterid",
    "diagnosis": "diagnosisid",
    "lab_result_cm": "lab_result_cm_id",
    "prescribing": "prescribingid",
    "immunization": "immunizationid",
}

# Lookup tables up to this size are coalesced to one partition, so cleaning them needs no shuffle.
SMALL_LOOKUP_BYTES = 1024 * 1024

TableInput = DataFrame | str | None


class Tables:
    """Reader for the tables in ``folder`` that applies their declared schemas.

    Opening a table whose files lack a declared column raises ``ValueError``, since Spark would
    read the column as null and a study would silently lose patients.

    Args:
        sites: Sites to filter every patient table to; None keeps all sites.
        given: Overrides for the tables in ``folder``, keyed by name. Each is a DataFrame or a
            path to Parquet or CSV data; None values are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: Sequence[str] | None = None,
        given: Mapping[str, TableInput] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.sites = sites
        self.given = {
            name: table for name, table in (given or {}).items() if table is not None
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, adding ``syn_pt_id`` if it contains patient data."""
        return with_patient_key(self.raw(name))

    def raw(self, name: str) -> DataFrame:
        """Return a table without adding ``syn_pt_id``. Memoized, so files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self._of_sites(self._open(name))
        return self._opened[name]

    def stream(
        self, name: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Read a patient table as a file stream, adding ``syn_pt_id``."""
        path = self._path(name)
        self._read_declared(name)
        if HadoopPath(self.spark, path).is_file():
            # The file stream source accepts a single file only as a glob pattern.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**(options or {}))
        return with_patient_key(self._of_sites(reader.parquet(path)))

    def layout_problems(self) -> list[str]:
        """List schema mismatches in ``folder``: declared columns that are missing or mistyped."""
        mismatches = []
        for name, ddl in SCHEMAS.items():
            if HadoopPath(self.spark, self._path(name)).exists():
                actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
                for field in StructType.fromDDL(ddl):
                    expected = field.dataType.simpleString()
                    actual = actual_types.get(field.name, "missing")
                    if actual != expected:
                        mismatches.append(
                            f"{name}.{field.name} should be {expected} but is {actual}"
                        )
        return mismatches

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        if name in self.given:
            override = self.given[name]
            is_dataframe = isinstance(override, DataFrame)
            return (
                override
                if is_dataframe
                else conform(load_table(self.spark, str(override)))
            )
        df = self._read_declared(name)
        if (
            name in LOOKUP_SCHEMAS
            and HadoopPath(self.spark, self._path(name)).size() <= SMALL_LOOKUP_BYTES
        ):
            return df.coalesce(1)
        return df

    def _read_declared(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        for file, file_columns in read_parquet_columns(df).items():
            if missing := [
                column for column in df.columns if column not in file_columns
            ]:
                raise ValueError(
                    f"{file} lacks the columns {missing} of the {name} table"
                )
        return df

    def _of_sites(self, df: DataFrame) -> DataFrame:
        if self.sites is None or "site" not in df.columns:
            return df
        return df.filter(F.col("site").isin(list(self.sites)))
