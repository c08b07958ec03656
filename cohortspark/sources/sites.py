"""Per-site data sources that run one SQL template across multiple sites.

In a template, ``SiteSchema`` is the placeholder for the site::

    SELECT CONCAT('SiteSchema', '_', patid) AS syn_pt_id, dx FROM SiteSchema.diagnosis;

After ``with_indications`` is called on a source, a template can also read the site's stored
indications as ``SiteSchema.index_all`` or, under any schema, as ``SiteSchema_index_all``.
"""

import re
import uuid
import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.values import escape_string
from cohortspark.runtime import (
    collect_distinct_values,
    create_local_dataframe,
    union_all,
)
from cohortspark.sources.conform import (
    COLUMN_TYPES,
    TypeRegistry,
    union_by_name,
    conform,
)
from cohortspark.sources.files import load_table
from cohortspark.sources.filesystem import HadoopPath, child_path
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.tables import PATIENT_TABLE_SCHEMAS, SCHEMAS, Tables
from cohortspark.vocabulary import PATIENT_KEY

SCHEMA_PLACEHOLDER = "SiteSchema"
SITE_LITERAL = f"'{SCHEMA_PLACEHOLDER}'"
SITE_TABLE_PATTERN = re.compile(rf"\b{SCHEMA_PLACEHOLDER}\.(\w+)")
INDICATION_TABLE_NAME = "index_all"
INDICATION_TABLE_PATTERN = re.compile(
    rf"\b(?:\w+\.)?{SCHEMA_PLACEHOLDER}[._]{INDICATION_TABLE_NAME}\b"
)
PATID_SUBQUERY_PATTERN = re.compile(
    rf"(?i:\b(?:\w+\.)?patid\s+in\s*\(\s*select\s+patid\s+from\s+){INDICATION_TABLE_PATTERN.pattern}"
)
POOLED_PATID_SUBQUERY = f"(site, patid) IN (SELECT site, patid FROM {SCHEMA_PLACEHOLDER}.{INDICATION_TABLE_NAME}"
SELECT = re.compile(r"\bselect\b", re.IGNORECASE)
MULTI_ROW_KEYWORD_PATTERN = re.compile(
    r"\b(distinct|group|having|over|order|limit|offset|pivot|tablesample)\b",
    re.IGNORECASE,
)
IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
CASE_PROBE_QUERY = f"SELECT 1 AS probe FROM {SCHEMA_PLACEHOLDER}.diagnosis"
VARCHAR_TYPE = "VARCHAR(255)"
MAX_PREVIEW_ROWS = 10_000


class SiteUnavailableError(Exception):
    """Raised when a site has no queryable data source."""


class SiteSource(ABC):
    """Base class for querying each site's copy of the common data model."""

    def __init__(self, spark: SparkSession, registry: TypeRegistry = COLUMN_TYPES):
        self.spark = spark
        self.registry = registry

    def query(self, template: str, sites: Sequence[str]) -> DataFrame:
        """Run the template per site, add ``site``, conform types and union the results by name."""
        if not sites:
            raise SiteUnavailableError("No site was listed")
        template = _strip_trailing_semicolon(template)
        site_dfs = (
            _tag_site_and_lowercase_columns(self.run(template, site), F.lit(site))
            for site in sites
        )
        return union_by_name([conform(df, self.registry) for df in site_dfs])

    def table(self, name: str, sites: Sequence[str]) -> DataFrame:
        """Read a full table for the given sites, with a ``site`` column and conformed types."""
        return self.query(f"SELECT * FROM {SCHEMA_PLACEHOLDER}.{name}", sites)

    def batches(self, sites: Sequence[str], template: str = "") -> list[list[str]]:
        """Group sites into batches to read in one job each. Defaults to one site per batch."""
        return [[site] for site in sites]

    def with_indications(self, dataset: SiteDataset) -> "SiteSource":
        """Return a source that also exposes each site's stored indications as a table."""
        return _SourceWithIndications(self, dataset)

    def run_with(
        self, indications_df: DataFrame, template: str, site: str
    ) -> DataFrame:
        """Run a template that references the site's indications, performing the join in Spark."""

        def resolve_table(name: str) -> DataFrame:
            select_all_sql = f"SELECT * FROM {SCHEMA_PLACEHOLDER}.{name}"
            return (
                indications_df
                if name == INDICATION_TABLE_NAME
                else self.run(select_all_sql, site)
            )

        return _run_sql_on_dataframes(self.spark, template, site, resolve_table)

    @abstractmethod
    def run(self, template: str, site: str) -> DataFrame:
        """Run the template against one site and return the raw result."""


class CatalogSites(SiteSource):
    """Source in which each site is a schema in the Spark catalog."""

    def run(self, template: str, site: str) -> DataFrame:
        return self.spark.sql(_substitute_schema(template, site))


class DatabaseSites(SiteSource):
    """JDBC source in which each site is a schema and queries are pushed down to the database.

    Args:
        url: The JDBC URL.
        properties: Connection properties, such as user and password.
        schemas: Mapping of site to schema name, for sites where the two differ.
        split_column: A date or numeric JDBC partition column. Results that contain it are read
            over ``splits`` connections, one range each. The outer ranges are unbounded and the
            first includes nulls, so every row is read exactly once. A record ID, or a hash of it
            selected by the template, gives the least skew. Results without the column are read
            over a single connection, with a warning.
        work_schema: A schema in which the connection may create tables. If set, the stored
            indications are copied to a new staging table there and templates that reference them
            run inside the database, so only the selected rows leave the site.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        schemas: Mapping[str, str] | None = None,
        split_column: str | None = None,
        splits: int = 8,
        work_schema: str | None = None,
        registry: TypeRegistry = COLUMN_TYPES,
    ):
        super().__init__(spark, registry)
        self.connection = {"url": url, "fetchsize": "10000", **(properties or {})}
        self.schemas = schemas or {}
        self.split_column = split_column
        self.splits = splits
        self.work_schema = work_schema

    def run(self, template: str, site: str) -> DataFrame:
        statement = _substitute_schema(template, self.schemas.get(site, site))
        return self._read(statement, **self._ranges(statement))

    def run_with(
        self, indications_df: DataFrame, template: str, site: str
    ) -> DataFrame:
        if self.work_schema is None:
            return super().run_with(indications_df, template, site)
        staging_table = (
            f"{self.work_schema}.{INDICATION_TABLE_NAME}_{uuid.uuid4().hex[:12]}"
        )
        # Spark quotes new column names, so they must match the database's default identifier case.
        probe_sql = _substitute_schema(CASE_PROBE_QUERY, self.schemas.get(site, site))
        normalize_case = (
            str.upper if self._read(probe_sql).columns[0].isupper() else str.lower
        )
        staging_df = indications_df.toDF(*map(normalize_case, indications_df.columns))
        write_to_database(
            staging_df, staging_table, {**self.connection, "numPartitions": self.splits}
        )
        return self.run(INDICATION_TABLE_PATTERN.sub(staging_table, template), site)

    def _read(self, statement: str, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.connection, **options)
        return reader.load(dbtable=f"({statement}\n) site_rows")

    def _ranges(self, statement: str) -> dict[str, object]:
        if self.split_column is None:
            return {}
        columns_by_lowercase = {
            name.lower(): name for name in self._read(statement).columns
        }
        column = columns_by_lowercase.get(self.split_column.lower())
        if column is None:
            message = f"No column {self.split_column!r} among {list(columns_by_lowercase)} to split a site by"
            warnings.warn(message, stacklevel=2)
            return {}
        bounds_sql = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({statement}\n) bounded"
        lower_bound, upper_bound = self._read(bounds_sql).first()
        if lower_bound == upper_bound:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": self.splits,
        }


class FileSites(SiteSource):
    """Source backed by per-site Parquet or CSV files, with paths from ``locate(site, table)``."""

    def __init__(
        self,
        spark: SparkSession,
        locate: Callable[[str, str], str],
        registry: TypeRegistry = COLUMN_TYPES,
    ):
        super().__init__(spark, registry)
        self.locate = locate

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, suffix: str = ".parquet"
    ) -> "FileSites":
        """Create a source for files laid out as ``root/<site>/<table><suffix>``."""
        return cls(
            spark,
            lambda site, table: child_path(child_path(root, site), table + suffix),
        )

    def run(self, template: str, site: str) -> DataFrame:
        return _run_sql_on_dataframes(
            self.spark, template, site, lambda name: self._open(site, name)
        )

    def _open(self, site: str, table: str) -> DataFrame:
        path = self.locate(site, table)
        if not HadoopPath(self.spark, path).exists():
            raise SiteUnavailableError(f"{site} has no {table} table at {path}")
        return load_table(self.spark, path)


class PooledSites(SiteSource):
    """Source that reads each site's rows from the pooled tables.

    Filtering a pooled table per site would scan it once per site. Row-wise templates (projections
    and filters only) cannot mix data across sites, so they run for all sites in a single scan.
    This includes templates with a ``patid IN (SELECT patid FROM ...)`` subquery on the stored
    indications. All others run per site, which is cheap if the tables are partitioned by site.

    Args:
        tables: The pooled dataset.
        names: The tables used to discover sites; a site must have rows in at least one of them.
    """

    def __init__(
        self,
        tables: Tables,
        names: Sequence[str] = tuple(PATIENT_TABLE_SCHEMAS),
        registry: TypeRegistry = COLUMN_TYPES,
    ):
        super().__init__(tables.spark, registry)
        self.tables = tables
        self.names = names
        self._has_delivered: dict[str, bool] = {}

    @cached_property
    def sites(self) -> list[str]:
        """The sites that have data, sorted by code point."""
        return collect_distinct_values(self._deliveries(), "site")

    def with_indications(self, dataset: SiteDataset) -> "PooledSites":
        new_source, tables = copy(self), self.tables
        overrides = {**tables.given, INDICATION_TABLE_NAME: _with_patid(dataset.read())}
        new_source.tables = Tables(self.spark, tables.folder, tables.sites, overrides)
        return new_source

    def batches(self, sites: Sequence[str], template: str = "") -> list[list[str]]:
        missing_sites = self._absent(sites)
        available_sites = [site for site in sites if site not in missing_sites]
        if not available_sites or (template and not _is_row_wise(template)):
            return super().batches(sites)
        return [available_sites, *([site] for site in missing_sites)]

    def table(self, name: str, sites: Sequence[str]) -> DataFrame:
        return conform(self._rows(name, sites), self.registry)

    def query(self, template: str, sites: Sequence[str]) -> DataFrame:
        if len(sites) == 1 or not _is_row_wise(template):
            return super().query(template, sites)
        sql_with_site = SELECT.sub(
            "SELECT site AS row_site,", _strip_trailing_semicolon(template), count=1
        )
        pooled_sql = PATID_SUBQUERY_PATTERN.sub(POOLED_PATID_SUBQUERY, sql_with_site)
        statement = _to_sql_format_string(pooled_sql.replace(SITE_LITERAL, "site"))
        table_dfs = {
            name: self._rows(name, sites) for name in find_referenced_tables(template)
        }
        df = self.spark.sql(statement, **table_dfs)
        return conform(
            _tag_site_and_lowercase_columns(df, F.col("row_site")).drop("row_site"),
            self.registry,
        )

    def run(self, template: str, site: str) -> DataFrame:
        return _run_sql_on_dataframes(
            self.spark, template, site, lambda name: self._rows(name, [site])
        )

    def _rows(self, name: str, sites: Sequence[str]) -> DataFrame:
        if name not in SCHEMAS and name not in self.tables.given:
            raise ValueError(f"The pooled delivery has no table {name!r}")
        if missing_sites := self._absent(sites):
            raise SiteUnavailableError(f"No delivery from {', '.join(missing_sites)}")
        return self.tables.raw(name).filter(F.col("site").isin(list(sites)))

    def _absent(self, sites: Sequence[str]) -> list[str]:
        """Return the given sites that have no rows. Only uncached sites are queried."""
        if "sites" in vars(self):
            return [site for site in sites if site not in self.sites]
        if uncached_sites := [
            site for site in sites if site not in self._has_delivered
        ]:
            found_sites = collect_distinct_values(
                self._deliveries().filter(F.col("site").isin(uncached_sites)), "site"
            )
            self._has_delivered |= {
                site: site in found_sites for site in uncached_sites
            }
        return [site for site in sites if not self._has_delivered[site]]

    def _deliveries(self) -> DataFrame:
        return union_all(self.tables.raw(name).select("site") for name in self.names)


class PreviewSites(SiteSource):
    """Wrapper that limits a source to a few rows per site and stops reading at the limit."""

    def __init__(self, source: SiteSource, max_rows: int):
        if not 0 < max_rows <= MAX_PREVIEW_ROWS:
            raise ValueError(f"A preview has 1 to {MAX_PREVIEW_ROWS} rows per site")
        super().__init__(source.spark, source.registry)
        self.source = source
        self.rows = max_rows

    def query(self, template: str, sites: Sequence[str]) -> DataFrame:
        return (
            super().query(template, sites)
            if sites
            else self.source.query(template, sites)
        )

    def run(self, template: str, site: str) -> DataFrame:
        full_df = self.source.run(template, site)
        return create_local_dataframe(
            self.spark, full_df.take(self.rows), full_df.schema
        ).coalesce(1)


class _SourceWithIndications(SiteSource):
    def __init__(self, source: SiteSource, dataset: SiteDataset):
        super().__init__(source.spark, source.registry)
        self.source = source
        self.sites = dataset.saved_contents().keys()
        self.indications = _with_patid(dataset.read())

    def run(self, template: str, site: str) -> DataFrame:
        if not INDICATION_TABLE_PATTERN.search(template):
            return self.source.run(template, site)
        if site not in self.sites:
            raise SiteUnavailableError(f"{site} has no stored indications")
        site_indications_df = self.indications.filter(F.col("site") == site).drop(
            "site"
        )
        return self.source.run_with(site_indications_df, template, site)


def find_referenced_tables(template: str) -> list[str]:
    """Return the distinct site tables referenced by a template."""
    return list(
        dict.fromkeys(
            name.lower()
            for name in SITE_TABLE_PATTERN.findall(_qualify_indication_table(template))
        )
    )


def write_to_database(df: DataFrame, table: str, options: Mapping[str, object]) -> None:
    """Write to a new JDBC table, storing strings as VARCHAR.

    Some databases cannot compare values of the type that Spark uses for strings by default.
    """
    column_types = ", ".join(
        f"{name} {VARCHAR_TYPE}" for name, dtype in df.dtypes if dtype == "string"
    )
    df.write.format("jdbc").save(
        dbtable=table, createTableColumnTypes=column_types, **options
    )


def _tag_site_and_lowercase_columns(df: DataFrame, site: Column) -> DataFrame:
    """Prepend ``site`` and lowercase the column names, which some sources return in uppercase."""
    renamed_df = df.toDF(*(name.lower() for name in df.columns))
    return renamed_df.drop("site").select(site.alias("site"), "*")


def _with_patid(indications_df: DataFrame) -> DataFrame:
    return indications_df.withColumn(
        "patid", F.substr(PATIENT_KEY, F.length("site") + 2)
    ).drop(PATIENT_KEY)


def _qualify_indication_table(template: str) -> str:
    """Normalize references to the indications table to ``SiteSchema.index_all``."""
    return INDICATION_TABLE_PATTERN.sub(
        f"{SCHEMA_PLACEHOLDER}.{INDICATION_TABLE_NAME}", template
    )


def _strip_trailing_semicolon(template: str) -> str:
    return template.strip().rstrip(";")


def _substitute_schema(template: str, schema: str) -> str:
    if not IDENTIFIER_PATTERN.fullmatch(schema):
        raise SiteUnavailableError(f"{schema!r} is not safe to use as a schema name")
    return template.replace(SCHEMA_PLACEHOLDER, schema)


def _is_row_wise(template: str) -> bool:
    """Check for a simple SELECT from one site table. Errs toward False, which is always safe."""
    outer_query = _qualify_indication_table(PATID_SUBQUERY_PATTERN.sub("", template))
    remainder, table_count = SITE_TABLE_PATTERN.subn(
        "", outer_query.replace(SITE_LITERAL, "")
    )
    is_simple = table_count == len(
        SELECT.findall(remainder)
    ) == 1 and not MULTI_ROW_KEYWORD_PATTERN.search(remainder)
    return is_simple and SCHEMA_PLACEHOLDER not in remainder


def _to_sql_format_string(template: str) -> str:
    """Convert a template to a ``spark.sql`` format string taking one DataFrame per site table."""
    ctes = [
        f"{name} AS (SELECT * FROM {{{name}}})"
        for name in find_referenced_tables(template)
    ]
    if not ctes:
        raise ValueError(f"The template reads no {SCHEMA_PLACEHOLDER}.<table>")
    body = (
        SITE_TABLE_PATTERN.sub(r"\1", _qualify_indication_table(template))
        .replace("{", "{{")
        .replace("}", "}}")
    )
    return f"WITH {', '.join(ctes)} SELECT * FROM ({body}\n)"


def _run_sql_on_dataframes(
    spark: SparkSession,
    template: str,
    site: str,
    resolve_table: Callable[[str], DataFrame],
) -> DataFrame:
    table_dfs = {name: resolve_table(name) for name in find_referenced_tables(template)}
    return spark.sql(
        _to_sql_format_string(template).replace(
            SCHEMA_PLACEHOLDER, escape_string(site)
        ),
        **table_dfs,
    )
