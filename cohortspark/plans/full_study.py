"""End-to-end study pipeline, from site extraction to the final crosstab.

Output folder layout::

    indications/site=.../
    source_data/{demographic,diagnosis,index_all}/site=.../
    result/{flat_file,crosstab,site_report}/
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.design import DEFAULT_DESIGN, StudyDesign
from cohortspark.operators.tabulation import build_status_crosstab
from cohortspark.plans.indications import design_fingerprint, store_indications
from cohortspark.plans.study import EVENT_TABLES, Study
from cohortspark.runtime import resolve_output_folder, run_concurrently
from cohortspark.sources.extract import (
    Extract,
    NoSiteLoaded,
    refresh_sites,
    site_statuses,
)
from cohortspark.sources.files import save_table
from cohortspark.sources.filesystem import child_path
from cohortspark.sources.site_dataset import SiteDataset
from cohortspark.sources.sites import PooledSites, SiteSource
from cohortspark.sources.tables import Tables

# Maps each extract name to its required site tables and the method that builds it.
EXTRACTS = {
    "demographic": (["demographic"], Study.demographic_extract),
    "diagnosis": (["diagnosis"], Study.diagnosis_extract),
    "index_all": ([], Study.indications_in_period),
}


def full_study_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the full study and return the crosstab of patients by sex and long-COVID status.

    ``folder`` is the study's output folder, and ``resume`` continues an interrupted run in it. See
    ``run_study`` for sources other than the pooled tables.
    """
    tables = Tables(spark, data_dir, given=design.inputs)
    source = PooledSites(tables, ["demographic", *EVENT_TABLES])
    sites = source.sites if design.sites is None else design.sites
    return run_study(
        source,
        sites,
        data_dir,
        resolve_output_folder(spark, folder),
        design,
        resume=resume,
    )


def run_study(
    source: SiteSource,
    sites: Sequence[str],
    lookup_dir: str,
    output_folder: str,
    design: StudyDesign = DEFAULT_DESIGN,
    *,
    resume: bool = False,
) -> DataFrame:
    """Extract from any ``SiteSource``, analyse the saved extracts and return the saved crosstab.

    A site that fails at any step is reported and excluded from the whole analysis. Otherwise, a
    site missing only its diagnoses would appear to have no long-COVID cases.

    Args:
        lookup_dir: The folder containing the lab test lookup and the outcome definition.
        resume: Reuse the completed outputs of an earlier run with the same design.
    """
    spark = source.spark
    source_data_path = child_path(output_folder, "source_data")
    targets = {
        name: SiteDataset(spark, child_path(source_data_path, name))
        for name in EXTRACTS
    }
    if not resume:
        for target in targets.values():
            target.reopen(sites)
    indications = store_indications(
        source, sites, lookup_dir, design, output_folder, resume
    )
    kinds = indications.dataset.contents

    def save_extract(name: str) -> Extract:
        table_names, build_fn = EXTRACTS[name]

        def build_batch(batch: Sequence[str]) -> DataFrame:
            inputs = {table: source.table(table, batch) for table in table_names}
            study = Study(spark, lookup_dir, design, **inputs)
            return build_fn(
                study.use_indications(indications.dataset.read(batch), kinds)
            )

        batches = source.batches(indications.loaded)
        fingerprint = design_fingerprint(design)
        return refresh_sites(
            targets[name], batches, build_batch, label=fingerprint, resume=resume
        )

    extracts = [indications, *run_concurrently(spark, save_extract, EXTRACTS)]
    failures = {
        site: cause for extract in extracts for site, cause in extract.failures.items()
    }
    successful_sites = [site for site in indications.loaded if site not in failures]
    if failures and not successful_sites:
        raise NoSiteLoaded(failures)

    extract_dfs = {
        name: target.read(successful_sites) for name, target in targets.items()
    }
    in_period_df = extract_dfs.pop("index_all")
    study = Study(spark, lookup_dir, design, **extract_dfs).use_indications(
        in_period_df, kinds
    )
    result_path = child_path(output_folder, "result")
    save_table(
        site_statuses(spark, successful_sites, failures), result_path, "site_report"
    )
    flat_file_df = save_table(study.flat_file, result_path, "flat_file")
    return save_table(
        build_status_crosstab(flat_file_df, "sex"), result_path, "crosstab"
    )
