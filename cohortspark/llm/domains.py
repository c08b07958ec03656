"""A naive Bayes classifier of domains over hashed words, in built-in functions."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.expressions import array_literal, let, split_words

NUM_WORD_BUCKETS = 4096
# Each domain's word shares are mixed with those of all domains, in this proportion.
SMOOTHING = 0.2


@dataclass(frozen=True)
class DomainClassifier:
    """The log prior of each domain, and its log share of every bucket of words."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_shares: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(cls, labelled: DataFrame) -> "DomainClassifier":
        """Count the words of all rows of ``text`` and ``domain``; those lacking either are skipped.

        Only the counts leave the executors: WORD_BUCKETS of them for each domain.
        """
        words = labelled.filter(F.col("domain").isNotNull()).select(
            "domain", F.posexplode(split_words("text")).alias("position", "word")
        )
        cells = words.groupBy("domain", _hash_bucket(F.col("word"))).agg(
            F.count("*"), F.count_if(F.col("position") == 0)
        )
        counts = defaultdict(lambda: [0] * NUM_WORD_BUCKETS)
        documents = defaultdict(int)
        for domain, bucket, occurrences, openings in cells.collect():
            counts[domain][bucket] = occurrences
            documents[domain] += openings
        domains = tuple(sorted(counts))
        shares = [_normalize(counts[domain]) for domain in domains]
        common = _normalize(
            [sum(column) + 1 / NUM_WORD_BUCKETS for column in zip(*shares)]
        )
        priors = _normalize([documents[domain] for domain in domains])
        return cls(
            domains,
            tuple(map(math.log, priors)),
            tuple(_smoothed_log_probs(own, common) for own in shares),
        )

    def posteriors(self, words: Column) -> Column:
        """The probability of each of ``domains``, in their order; the priors if there is no word.

        Words are far from independent, so n of them count as sqrt(n). Memberships then stay soft
        for short and mixed texts.
        """
        if not self.domains:
            return F.array().cast("array<double>")

        def scores(buckets: Column) -> Column:
            damping = F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
            evidence = (
                _sum_bucket_weights(buckets, table) for table in self.log_shares
            )
            weighed = (
                prior + own / damping for prior, own in zip(self.log_priors, evidence)
            )
            return F.array(*weighed)

        return let(let(F.transform(words, _hash_bucket), scores), _softmax)


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_WORD_BUCKETS))


def _normalize(amounts: list[float]) -> list[float]:
    total = sum(amounts)
    return [amount / total for amount in amounts]


def _smoothed_log_probs(own: list[float], common: list[float]) -> tuple[float, ...]:
    mixed = (
        (1 - SMOOTHING) * share + SMOOTHING * base for share, base in zip(own, common)
    )
    return tuple(round(math.log(share), 3) for share in mixed)


def _sum_bucket_weights(buckets: Column, table: tuple[float, ...]) -> Column:
    return let(
        array_literal(table, "double"),
        lambda values: F.aggregate(
            buckets, F.lit(0.0), lambda total, at: total + values[at]
        ),
    )


def _softmax(scores: Column) -> Column:
    def normalised(odds: Column) -> Column:
        total = F.aggregate(odds, F.lit(0.0), lambda so_far, each: so_far + each)
        return let(total, lambda own: F.transform(odds, lambda each: each / own))

    odds = let(
        F.array_max(scores),
        lambda top: F.transform(scores, lambda each: F.exp(each - top)),
    )
    return let(odds, normalised)
