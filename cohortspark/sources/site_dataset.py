"""A dataset partitioned by site, where each partition can be overwritten independently."""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.sources import formats
from cohortspark.sources.conform import union_by_name
from cohortspark.sources.filesystem import HadoopPath, mark_as_managed_output

MANIFEST_DIR = "_receipts"
SITE_PARTITION_PREFIX = "site="
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteManifest:
    """Record of a completed write: its sites and the format and schema needed to read them."""

    sites: list[str]
    file_format: str
    schema: str
    label: str | None
    contents: list[str] = field(default_factory=list)


class SiteDataset:
    """Parquet or CSV files under ``path/site=<name>``, plus a manifest for each completed write.

    Manifests let an interrupted run skip completed sites and provide the schema for CSV reads.
    They also record ``contents``: the kinds of rows the write covers, even if none were found.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = formats.PARQUET,
        contents: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.file_format = formats.resolve_format(file_format)
        self.contents = list(contents)

    def saved_contents(self) -> dict[str, list[str]]:
        """Return the ``contents`` recorded in each site's latest manifest."""
        return {
            site: manifest.contents
            for site, manifest in _get_latest_manifest_by_site(self._receipts()).items()
        }

    def finished_sites(self, label: str) -> set[str]:
        """Return the sites whose latest manifest has the given label."""
        latest_by_site = _get_latest_manifest_by_site(self._receipts())
        return {
            site for site, manifest in latest_by_site.items() if manifest.label == label
        }

    def reopen(self, sites: Collection[str]) -> None:
        """Mark the sites as incomplete until their next write. Existing rows remain readable."""
        manifests = self._receipts()
        latest_by_site = _get_latest_manifest_by_site(manifests)
        for manifest in manifests:
            affected_sites = [
                site
                for site in manifest.sites
                if site in sites and latest_by_site[site] is manifest
            ]
            if affected_sites and manifest.label is not None:
                self._add(replace(manifest, sites=affected_sites, label=None))

    def replace_sites(
        self, df: DataFrame, sites: Sequence[str], label: str = ""
    ) -> None:
        """Overwrite the listed site partitions with ``df``, leaving other sites unchanged.

        Spark commits the partitions only after every task succeeds, so a source failure
        mid-write leaves no partial output and preserves the site's existing data.
        """
        partition_paths = self._folders_of(sites)
        previous_listings = [
            HadoopPath(self.spark, partition_path).names()
            for partition_path in partition_paths
        ]
        mark_as_managed_output(self.spark, self.path)
        formats.overwrite_partitions(
            df, self.path, self.file_format, ["site"], len(sites), "dynamic"
        )
        for partition_path, previous_files in zip(
            partition_paths, previous_listings, strict=True
        ):
            # Dynamic overwrite skips sites with no new rows, so write an empty result explicitly.
            if HadoopPath(self.spark, partition_path).names() == previous_files:
                empty_writer = formats.writer(
                    df.drop("site").limit(0), self.file_format
                )
                empty_writer.save(partition_path, mode="overwrite")
        self._add(
            WriteManifest(
                list(sites), self.file_format, df.schema.json(), label, self.contents
            )
        )

    def read(self, sites: Sequence[str] | None = None) -> DataFrame:
        """Read all sites that have a manifest, or only those listed, unioned by column name."""
        manifests = self._receipts()
        sites_by_layout = defaultdict(list)
        if not manifests:
            raise FileNotFoundError(f"Nothing was completely saved in {self.path}")
        for site, manifest in _get_latest_manifest_by_site(manifests).items():
            if sites is None or site in sites:
                sites_by_layout[manifest.file_format, manifest.schema].append(site)
        if not sites_by_layout:
            return self._scan(manifests[-1].file_format, manifests[-1].schema, [])
        return union_by_name(
            [
                self._scan(*layout, layout_sites)
                for layout, layout_sites in sites_by_layout.items()
            ]
        )

    def _scan(self, file_format: str, schema_json: str, sites: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json)).toNullable()
        df = (
            formats.create_reader(self.spark, file_format)
            .schema(schema)
            .load(self.path)
        )
        return (
            formats.restore_empty_site_name(df)
            .filter(F.col("site").isin(sites))
            .to(schema)
        )

    def _folders_of(self, sites: Sequence[str]) -> list[str]:
        """Return the existing partition directories for the given sites."""
        partition_names = {
            SITE_PARTITION_PREFIX + (site or HIVE_DEFAULT_PARTITION) for site in sites
        }
        names = HadoopPath(self.spark, self.path).names()
        return [
            f"{self.path}/{name}" for name in names if unquote(name) in partition_names
        ]

    def _add(self, manifest: WriteManifest) -> None:
        filename = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
        HadoopPath(self.spark, f"{self.path}/{MANIFEST_DIR}/{filename}").create(
            json.dumps(asdict(manifest))
        )

    def _receipts(self) -> list[WriteManifest]:
        """Load all manifests, oldest first."""
        manifest_dir = f"{self.path}/{MANIFEST_DIR}"
        filenames = [
            name
            for name in HadoopPath(self.spark, manifest_dir).names()
            if name.endswith(".json")
        ]
        json_strings = (
            HadoopPath(self.spark, f"{manifest_dir}/{name}").read_text()
            for name in filenames
        )
        return [WriteManifest(**json.loads(text)) for text in json_strings]


def _get_latest_manifest_by_site(
    manifests: list[WriteManifest],
) -> dict[str, WriteManifest]:
    return {site: manifest for manifest in manifests for site in manifest.sites}
