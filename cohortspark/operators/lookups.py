"""Join coded events to lookup tables by exact code or by prefix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import is_in_values, fill_null
from cohortspark.operators.ordering import get_first_row_per_key
from cohortspark.operators.skew import salted_join
from cohortspark.vocabulary import CATEGORY_COL

MAX_BROADCAST_ROWS = 20_000
PREFERRED_VOCABULARY = "ICD10CM"


def join_lookup(
    events: DataFrame, lookup: DataFrame, code: str, how: str = "inner"
) -> DataFrame:
    """Join events to a lookup table, choosing the join strategy from the lookup's row count.

    A small lookup is broadcast and, where the join type allows, its codes are pushed down as a
    filter on the events scan, which discards most rows more cheaply than the join would. A large
    lookup uses a shuffle join with skewed codes salted.
    """
    code_rows = lookup.select(code).take(MAX_BROADCAST_ROWS + 1)
    if len(code_rows) > MAX_BROADCAST_ROWS:
        return salted_join(events, lookup, code, how)
    in_lookup = is_in_values(
        code, (str(row[0]) for row in code_rows if row[0] is not None)
    )
    match how:
        case "left_semi":
            return events.filter(in_lookup)
        case "left_anti":
            return events.filter(~fill_null(in_lookup, False))
        case "inner":
            return events.filter(in_lookup).join(F.broadcast(lookup), code)
    return events.join(F.broadcast(lookup), code, how)


def filter_by_codes(
    events: DataFrame, code: str, codes: DataFrame | Sequence[str]
) -> DataFrame:
    """Keep events whose code is in a list or one-column DataFrame; duplicate codes add no rows."""
    if isinstance(codes, DataFrame):
        return join_lookup(events, codes.toDF(code), code, "left_semi")
    return events.filter(is_in_values(code, codes))


def tag_categories(
    diagnosis: DataFrame, definition: DataFrame, category: str = CATEGORY_COL
) -> DataFrame:
    """Return one row per diagnosis and category by exact code match, dropping unmatched rows."""
    code_categories = (
        definition.select(F.col("i10_code").alias("dx"), category).dropna().distinct()
    )
    return join_lookup(diagnosis.drop(category), code_categories, "dx")


def with_organ_system(
    df: DataFrame, crosswalk: DataFrame, category: str = CATEGORY_COL
) -> DataFrame:
    """Add each category's ``organ_system`` and plot ``color``, or null if not in the crosswalk."""
    labels = crosswalk.select(
        F.col(CATEGORY_COL).alias(category), "organ_system", "color"
    )
    labelled = join_lookup(df, labels, category, "left")
    return labelled.select(*df.columns, "organ_system", "color")


def join_code_descriptions(diagnosis: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add one ``vocabulary_id`` and ``concept_name`` per diagnosis, dropping unmatched rows."""
    candidates = descriptions.select(
        F.col("concept_code").alias("dx"),
        (F.col("vocabulary_id") != PREFERRED_VOCABULARY).alias("is_fallback"),
        "vocabulary_id",
        "concept_name",
    )
    preferred = get_first_row_per_key(
        candidates, ["dx"], ["is_fallback", "vocabulary_id"]
    ).drop("is_fallback")
    return join_lookup(diagnosis, preferred, "dx")


def match_prefixes(
    diagnosis: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``dx_clean``, ``category`` and ``score`` from the first prefix matching each code.

    The lowest ordinal takes precedence, even over a longer prefix, and a category's score comes
    from its highest-ordinal row. Unmatched diagnoses are dropped. Multiple mappings, identified
    by the columns in ``by``, can be applied in one pass.

    A ``startswith`` join condition would compare every code with every prefix, so both matching
    strategies use only equi-joins.
    """
    rule_count, min_prefix_length = mapping.agg(
        F.count("*"), F.min(F.length("dx_clean"))
    ).first()
    category_window = Window.partitionBy(*by, "category").orderBy(F.desc("ordinal"))
    score = F.first("score").over(category_window).alias("score")
    rules = mapping.select(
        *by, F.struct("ordinal", "dx_clean", "category", score).alias("rule")
    )
    if rule_count <= MAX_BROADCAST_ROWS:
        matched = _match_by_prefix_bucket(diagnosis, rules, by, min_prefix_length or 0)
    else:
        matched = _match_by_exploded_prefixes(diagnosis, rules, by)
    return matched.select(
        *diagnosis.columns, *by, "rule.dx_clean", "rule.category", "rule.score"
    )


def _match_by_prefix_bucket(
    diagnosis: DataFrame, rules: DataFrame, by: Sequence[str], prefix_length: int
) -> DataFrame:
    """Bucket rules by their leading characters and match each code against its own bucket only."""
    grouped_rules = rules.groupBy(
        *by, F.substring("rule.dx_clean", 1, prefix_length).alias("stem")
    )
    buckets = grouped_rules.agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    matching_rules = F.filter(
        "rules", lambda rule: F.col("dx").startswith(rule["dx_clean"])
    )
    keyed_diagnosis = diagnosis.withColumn("stem", F.substring("dx", 1, prefix_length))
    first_match = F.explode(F.slice(matching_rules, 1, 1))
    return join_lookup(keyed_diagnosis, buckets, "stem").withColumn("rule", first_match)


def _match_by_exploded_prefixes(
    diagnosis: DataFrame, rules: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join all prefixes of each distinct code to the rules, trading a broadcast for a second scan."""
    prefixes = (
        diagnosis.select("dx")
        .distinct()
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.length("dx"))))
    )
    matches = prefixes.join(rules, F.left("dx", "length") == F.col("rule.dx_clean"))
    return salted_join(
        diagnosis, matches.groupBy(*by, "dx").agg(F.min("rule").alias("rule")), "dx"
    )
