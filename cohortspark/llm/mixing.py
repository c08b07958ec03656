"""Mixing a corpus to target weights when documents belong to domains only in part.

A document of ``t`` tokens, sampled at rate ``r``, adds ``r * t * p`` expected tokens to a domain in
which its posterior is ``p``. The rates minimise the squared gaps between these totals and their
targets, each divided by the domain's supply. Everything runs in built-in functions.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.domains import DomainClassifier
from cohortspark.llm.expressions import array_literal, let, split_words
from cohortspark.runtime import materialize

# After this many steps the rates are saved, so that no pass has to replay more of them.
STEPS_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, kept as the gradient steps that lead any document to its rate.

    A document gets as many copies as the whole part of its rate and, with the rest as probability,
    one more. The draw depends only on the seed, the id and the text, so repeated rows get the same.
    A null text has no tokens and the priors as its posteriors. A text of any length is read whole,
    and an empty table gives no rows.
    """

    classifier: DomainClassifier
    members: DataFrame
    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...]
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def rates(self, seed: int = 0) -> DataFrame:
        """Each fitted row's ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``."""
        member = F.col("member")
        domains = array_literal(self.classifier.domains, "string")
        return self.members.withColumn("rate", self._rate(member)).select(
            "member.doc_id",
            "member.n_tokens",
            F.map_from_arrays(domains, "member.posteriors").alias("posteriors"),
            "rate",
            _sample_copy_count(member, F.col("rate"), seed).alias("copies"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The mixed corpus: each row of ``docs``, unchanged, as often as it is drawn.

        Texts are classified again, which costs less than shuffling them to meet their rates.
        """
        copies = let(
            _document_stats(self.classifier),
            lambda own: _sample_copy_count(own, self._rate(own), seed),
        )
        return docs.select(F.inline(F.array_repeat(F.struct("*"), copies)))

    def _rate(self, member: Column) -> Column:
        return _apply_gradient_steps(
            F.lit(self.first_rate), member["posteriors"], self.steps, self.max_rate
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = 4.0,
    *,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit document rates from 0 to ``max_rate`` by projected gradient descent over all documents.

    Each step is one aggregation, of which only a total per domain leaves the executors. Tokens are
    counted as words. Where the targets are out of reach, the rates come as near as they can.

    Args:
        weights: Each domain's share of the mix, in any unit; a domain not listed gets none. The
            weight of a domain that the classifier never saw is spread over the others. If it saw
            none of them, every document keeps the rate ``token_share``.
        token_share: The size of the mix relative to the corpus. None takes the largest mix that
            every domain can supply at ``max_rate``, so the scarcest one sets the size. A domain
            that is no document's likeliest is then absent, and its weight is spread too. If all
            are absent, every document keeps ``max_rate``.
        tolerance: Stop when no domain's total moves by more than this share of the corpus.
    """
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("No weight may be negative, and at least one must be positive")
    first_rate = float(max_rate if token_share is None else min(token_share, max_rate))
    if first_rate <= 0:
        raise ValueError("token_share and max_rate must be positive")
    domains = classifier.domains
    if unknown := sorted(
        domain for domain in weights.keys() - domains if weights[domain]
    ):
        warnings.warn(
            f"No labelled text belongs to the domains {unknown}", stacklevel=2
        )
    members = materialize(docs.select(_document_stats(classifier).alias("member")))
    if token_share is None:
        weights = _filter_present_weights(members, domains, weights)
    known_weight = sum(weights.get(domain, 0) for domain in domains)
    if not known_weight:
        return Mixture(classifier, members, first_rate, max_rate, (), {}, {})

    rated = members.select(
        "member.n_tokens", "member.posteriors", F.lit(first_rate).alias("rate")
    )
    totals = _compute_domain_totals(rated, len(domains))
    supply = [total / first_rate for total in totals]
    if token_share is None:
        wanted = ((held, weights.get(name)) for held, name in zip(supply, domains))
        largest = min(held * known_weight / weight for held, weight in wanted if weight)
        token_share = first_rate = max_rate * min(largest / sum(supply), 1.0)
        rated = rated.withColumn("rate", F.lit(first_rate))
        totals = [held * first_rate for held in supply]
    targets = [
        token_share * sum(supply) * weights.get(name, 0) / known_weight
        for name in domains
    ]
    steps, unsaved, moved = [], [], math.inf
    while moved > tolerance * sum(supply):
        if len(steps) == max_steps:
            warnings.warn(
                f"The rates were still moving after {max_steps} steps", stacklevel=2
            )
            break
        # Scaled by supply and by tokens, the curvature is at most 1, so a full step is safe.
        gaps = zip(totals, targets, supply)
        steps.append(
            tuple((total - target) / max(held, 1.0) for total, target, held in gaps)
        )
        unsaved.append(steps[-1])
        rate = _apply_gradient_steps(
            F.col("rate"), F.col("posteriors"), unsaved, max_rate
        )
        stepped = rated.withColumn("rate", rate)
        if len(unsaved) == STEPS_PER_CHECKPOINT:
            rated = stepped = materialize(stepped)
            unsaved = []
        before, totals = totals, _compute_domain_totals(stepped, len(domains))
        moved = max(abs(new - old) for new, old in zip(totals, before))
    by_domain = dict(zip(domains, targets)), dict(zip(domains, totals))
    return Mixture(classifier, members, first_rate, max_rate, tuple(steps), *by_domain)


def _filter_present_weights(
    members: DataFrame, domains: Sequence[str], weights: Mapping[str, float]
) -> dict[str, float]:
    """The weights of the domains that have documents; stray posteriors are no supply."""
    posteriors = F.col("member.posteriors")
    likeliest = F.array_position(posteriors, F.array_max(posteriors))
    (places,) = (
        members.filter("member.n_tokens > 0").agg(F.collect_set(likeliest)).first()
    )
    present = {domains[place - 1] for place in places}
    absent = [name for name in domains if weights.get(name) and name not in present]
    if present and absent:
        warnings.warn(f"No document belongs to the domains {absent}", stacklevel=3)
    return {name: weight for name, weight in weights.items() if name in present}


def _document_stats(classifier: DomainClassifier) -> Column:
    """All that the mix needs to know of a document."""
    return let(
        split_words("text"),
        lambda words: F.struct(
            F.col("doc_id").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            F.size(words).cast("long").alias("n_tokens"),
            classifier.posteriors(words).alias("posteriors"),
        ),
    )


def _sample_copy_count(member: Column, rate: Column, seed: int) -> Column:
    lot = F.xxhash64(F.lit(seed), member["doc_id"], member["text_hash"])
    return F.floor(rate + F.shiftrightunsigned(lot, 32) / 2.0**32).cast("int")


def _apply_gradient_steps(
    rate: Column, posteriors: Column, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Move a rate against each gradient in turn, and back into its range after every move."""

    def move(current: Column, surplus: Column) -> Column:
        terms = F.zip_with(posteriors, surplus, lambda share, gap: share * gap)
        lowered = F.aggregate(terms, current, lambda left, term: left - term)
        return F.least(F.greatest(lowered, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(array_literal(steps, "array<double>"), rate, move)


def _compute_domain_totals(rated: DataFrame, domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("n_tokens")
    totals = rated.agg(
        *(F.sum(tokens * F.col("posteriors")[place]) for place in range(domains))
    )
    return [total or 0.0 for total in totals.first()]
