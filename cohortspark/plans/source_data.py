"""Extract a study's source data with SQL templates that select the cohort from stored indications."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.plans.indications import store_indications
from cohortspark.plans.study import EVENT_TABLES
from cohortspark.runtime import create_local_dataframe, resolve_output_folder
from cohortspark.sources.conform import union_by_name
from cohortspark.sources.extract import Extract, NoSiteLoaded, extract_pooled
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.sites import PooledSites, SiteSource
from cohortspark.sources.tables import Tables

LEADING_COLUMNS = "data_name string, site string, syn_pt_id string"
COHORT_TEMPLATES = {
    "demographic": """
        SELECT patid, birth_date, race, hispanic, sex
        FROM SiteSchema.demographic
        WHERE patid IN (
            SELECT patid FROM SiteSchema.index_all
            WHERE index_date BETWEEN 'StudyStart' AND 'StudyEnd'
        )
    """,
    "diagnosis": """
        SELECT patid, admit_date, dx
        FROM SiteSchema.diagnosis
        WHERE admit_date <= 'StudyEnd' AND patid IN (
            SELECT patid FROM SiteSchema.index_all
            WHERE index_date BETWEEN 'StudyStart' AND 'StudyEnd'
        )
    """,
    "index_all": """
        SELECT patid, index_date, index_type, index_result, enc_type
        FROM SiteSchema.index_all
        WHERE index_date BETWEEN 'StudyStart' AND 'StudyEnd'
    """,
}


def cohort_source_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    templates: Mapping[str, str] = COHORT_TEMPLATES,
    folder: str | None = None,
) -> DataFrame:
    """Run SQL templates to extract only rows of patients with an indication in the study period.

    Returns the saved extracts unioned by column name, with each extract's name in ``data_name``.
    See ``extract_source_data`` for the template syntax and for sources other than pooled tables.
    """
    tables = Tables(spark, data_dir, given=design.inputs)
    source = PooledSites(tables, ["demographic", *EVENT_TABLES])
    sites = source.sites if design.sites is None else design.sites
    folder = resolve_output_folder(spark, folder)
    extracts = extract_source_data(source, sites, data_dir, folder, design, templates)
    extract_dfs = (
        extract.read().withColumn("data_name", F.lit(name))
        for name, extract in extracts.items()
    )
    return union_by_name(
        [create_local_dataframe(spark, [], LEADING_COLUMNS), *extract_dfs]
    )


def extract_source_data(
    source: SiteSource,
    sites: Sequence[str],
    lookup_dir: str,
    folder: str,
    design: StudyDesign = DEFAULT_DESIGN,
    templates: Mapping[str, str] = COHORT_TEMPLATES,
) -> dict[str, Extract]:
    """Store the sites' indications, then save each template's result as ``source_data/<name>``.

    Templates can query their site's indications, including ``patid``, as ``SiteSchema.index_all``.
    ``StudyStart`` and ``StudyEnd`` are placeholders for the study period's start and end dates.
    Failed sites are skipped and listed in the report saved alongside each table. A rerun overwrites
    the extracts.

    Raises:
        NoSiteLoaded: If no site loads for a table; that table is not written.
    """
    if not sites:
        raise NoSiteLoaded({})
    indications = store_indications(source, sites, lookup_dir, design, folder).conclude(
        skip_failed=True
    )
    source_with_indications = source.with_indications(indications.dataset)
    output_dir = child_path(folder, "source_data")

    def extract_table(name: str, template: str) -> Extract:
        start = design.period.start.isoformat()
        end = design.period.end.isoformat()
        query = template.replace("StudyStart", start).replace("StudyEnd", end)
        extract = extract_pooled(
            source_with_indications, query, indications.loaded, output_dir, name
        )
        return extract.conclude(skip_failed=True)

    return {name: extract_table(name, template) for name, template in templates.items()}
