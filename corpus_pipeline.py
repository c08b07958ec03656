"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to Parquet and read back as the
next stage's input, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import jobs
from cohortspark.llm.lines import drop_shared_lines
from cohortspark.llm.mixing import fit_mixture
from cohortspark.llm.quality import assess_quality
from cohortspark.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from cohortspark.operators.changes import content_digest
from cohortspark.runtime import resolve_output_folder, union_all
from cohortspark.sources.filesystem import HadoopPath, child_path

INPUT_TABLES = ("documents", "labels")
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts fail as too short."""
    return assess_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents. Rows are kept even if their text is empty."""
    deduplicated_df = drop_shared_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the rows with the smallest doc_id in each group.

    Rows with a null doc_id are always kept. Null texts and texts with no words form a single group.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return deduplicate_by_group(docs.select(*DOCUMENT_COLUMNS), groups_df)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample without replacement so that each domain's token share approaches its target weight.

    The mixture is as large as the scarcest domain allows, so only surplus documents are dropped.
    Duplicate rows are kept or dropped together, and a null text is sampled like an average one.
    """
    classifier = jobs.domain_classifier(spark, data_dir, jobs.DOMAIN_WEIGHTS)
    mixture = fit_mixture(
        docs, classifier, jobs.DOMAIN_WEIGHTS, token_share=None, max_rate=1.0
    )
    return mixture.sample(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1,024. A null text yields only an end-of-document token."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_near_copies),
    ("domain_mixing", mix_domains),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is saved under its name in ``folder``, which defaults to a new directory in
    the shared scratch space. Rerunning with the same folder resumes after the last completed stage.
    All stages ignore extra columns, process texts of any length without truncation and accept
    empty input.

    Raises:
        ValueError: If ``folder`` contains stage outputs built from different input files.
    """
    if folder:
        _record_or_verify_input_manifest(spark, folder, sf_dir)
    folder = resolve_output_folder(spark, folder)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = child_path(folder, stage_name)
        attempt_paths = [
            child_path(stage_dir, name) for name in HadoopPath(spark, stage_dir).names()
        ]
        output_path = next(
            (
                path
                for path in attempt_paths
                if HadoopPath(spark, f"{path}/_SUCCESS").exists()
            ),
            None,
        )
        if output_path is None:
            output_path = child_path(stage_dir, f"attempt-{len(attempt_paths) + 1}")
            stage_fn(spark, docs, sf_dir).write.parquet(output_path, compression="zstd")
        docs = spark.read.parquet(output_path)
    return docs


def _record_or_verify_input_manifest(
    spark: SparkSession, folder: str, data_dir: str
) -> None:
    """Write a digest of the input files' paths, sizes and mtimes, or verify the existing one."""
    tables = (jobs.read_table(spark, data_dir, name) for name in INPUT_TABLES)
    files_df = (
        union_all(
            table.select(table.metadataColumn("_metadata").alias("file"))
            for table in tables
        )
        .select("file.file_path", "file.file_size", "file.file_modification_time")
        .distinct()
    )
    digest = files_df.agg(content_digest(files_df)).first()[0]
    manifest_path = HadoopPath(spark, f"{folder}/_input")
    if not manifest_path.exists():
        manifest_path.create(digest)
    elif manifest_path.read_text() != digest:
        raise ValueError(
            f"The stages in {folder} were made from other input; choose a new folder"
        )
