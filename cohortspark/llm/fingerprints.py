"""Bottom-k fingerprints: the smallest hashes of a text's word shingles, in built-in functions.

A sketch is an ascending array of at most ``k`` distinct hashes. One with fewer holds every shingle
of its text, and estimates from such sketches are exact. All sketches that meet in one expression
must have been made with the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.expressions import let, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
MAX_HASH = 2**63 - 1


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    *,
    text: str = "text",
    output: str = "sketch",
) -> DataFrame:
    """Add each text's sketch as ``output``, which replaces a column of that name.

    Each row is sketched alone, whatever its id, so equal texts have equal sketches. A text shorter
    than a shingle is its own only shingle; a null or wordless one has the empty sketch. A text of
    any length is read whole, and an empty table gives no rows.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")

    def sketch(words: Column) -> Column:
        def shingle_hash(_: Column, start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + step) for step in range(shingle_words))
            )

        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return _bottom_k(F.array_distinct(F.transform(first_words, shingle_hash)), k)

    return docs.withColumn(output, let(split_words(text), sketch))


def merge(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of two parts together.

    Parts that overlap by one word less than a shingle merge into exactly the sketch of the whole.
    """
    return _bottom_k(F.array_union(first, second), k)


def merge_sketches(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` of all rows with equal ``keys``, such as a book's or a source's.

    Null is a key like any other. No task sends more than ``k`` hashes of a key to its merge.
    """
    hashes = parts.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest = hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    merged = smallest.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of two texts' shingles that both hold; 1 if neither has any."""
    either = _count_in_common_range(F.array_union(first, second), first, second, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(first, second)), either), F.lit(1.0)
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` holds; 1 if it has none.

    It is null if ``whole`` is so much larger that its sketch says nothing about ``part``.
    """
    judged = _count_in_common_range(part, part, whole, k)
    shared = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) == 0, 1.0).otherwise(F.try_divide(shared, judged))


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    range_covered = F.get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), range_covered), F.size(sketch).cast("double")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as text, with sixteen lower-case hex digits per hash."""
    return F.lower(
        F.concat_ws("", F.transform(sketch, lambda each: F.lpad(F.hex(each), 16, "0")))
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def _count_in_common_range(
    hashes: Column, first: Column, second: Column, k: int
) -> Column:
    """How many hashes lie in the range in which both sketches list all that their texts hold."""
    limit = F.least(F.get(first, k - 1), F.get(second, k - 1), F.lit(MAX_HASH))
    return let(limit, lambda own: F.size(F.filter(hashes, lambda each: each <= own)))
