"""Jobs that apply the corpus operators to the tables in a data directory.

Each job is a function ``job(spark, data_dir)``. Jobs that rewrite text return a digest of each
result so that runs can be compared; call the operator directly to get the text itself.
"""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.values import fill_null
from cohortspark.llm.domains import DomainClassifier
from cohortspark.llm.lines import drop_shared_lines
from cohortspark.llm.mixing import fit_mixture
from cohortspark.llm.packing import pack_documents
from cohortspark.llm.page_text import extract_main_text
from cohortspark.llm.quality import BASE_RULES, assess_quality
from cohortspark.llm.simhash import find_near_duplicate_groups
from cohortspark.llm.substrings import remove_repeated_passages
from cohortspark.llm.tasks import resolve_tokenizer_path
from cohortspark.llm.token_counts import count_tokens
from cohortspark.sources.filesystem import child_path

TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

LOW_QUALITY = "low_quality"
# English is half of the mixture, other languages are upsampled, and low-quality text is excluded.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12, LOW_QUALITY: 0.0}
MAX_LABELLED_DOCS = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(child_path(data_dir, f"{name}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words go because an earlier one holds the same fifty in a row."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the rules it failed."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def domain_mixing(
    spark: SparkSession, data_dir: str, *, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> DataFrame:
    """Return each document's domain posteriors and sampling rate in a corpus-sized mixture."""
    classifier = domain_classifier(spark, data_dir, weights)
    sampling_rates = fit_mixture(
        _read_texts(spark, data_dir), classifier, weights
    ).rates()
    posteriors = {
        f"p_{name}": fill_null(F.col("posteriors")[name], 0.0) for name in weights
    }
    return sampling_rates.withColumns(posteriors).drop("posteriors")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed a 4,096-token context."""
    model_path = resolve_tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), model_path).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the page it was compared with."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped per document because they occur in three or more documents."""
    deduplicated = drop_shared_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a 1,024-token sequence and its token id checksum."""
    return pack_with_checksums(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and add a CRC-32 checksum of each chunk's token ids."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def domain_classifier(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float],
    max_labelled: int = MAX_LABELLED_DOCS,
) -> DomainClassifier:
    """Fit a classifier for the domains in ``weights`` from the ``labels`` table.

    Low-quality documents form one domain; all others use their language as the domain. At most
    ``max_labelled`` labels are used, sampled deterministically by a hash of ``doc_id``.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").dropna()
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    labelled_docs = docs.join(F.broadcast(sampled_labels), "doc_id").select(
        "text", domain.alias("domain")
    )
    return DomainClassifier.fit(labelled_docs.filter(F.col("domain").isin(*weights)))


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB query that tests use to cross-check a job, or None if it has none."""
    sql_file = files(__package__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
