"""Resample a corpus to target domain weights using soft domain assignments.

Given a document's token count ``t``, domain posteriors ``p`` and sampling rate ``r``, a domain's expected token count
is the sum of ``r * t * p`` over the corpus. The rates minimize the squared errors of those totals, normalized by domain
size, using accelerated projected gradient descent (Beck and Teboulle, 2009) subject to ``0 <= r <= max_rate``.

A document's gradient is the dot product of its posteriors and a vector shared by all documents, so the history of those
vectors determines every rate. Each pass replays it in the tasks and returns one total per domain; no data is rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray
from rowferry.llm.domains import DomainClassifier
from rowferry.llm.rows import (
    broadcast_if_small,
    content_key,
    spread,
    checkpoint_to_storage,
    sanitize_text,
)
from rowferry.llm.tasks import Columns, map_chunks, sum_chunks


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` for a sample of ``size`` times the corpus's tokens, with rates capped at ``max_rate``.

    Weights are normalized to sum to 1 over the classifier's domains; a missing weight defaults to 0. Gradient descent
    stops once no domain total changes by more than ``tolerance`` times the target token count, or after ``max_passes``.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 1e-4
    max_passes: int = 100

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or self.size < 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "weights and size must not be negative, and max_rate must be positive"
            )


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent history: a uniform initial rate and one (momentum, per-domain gradient) pair per step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, chunk: pa.RecordBatch) -> np.ndarray:
        posteriors = _to_matrix(chunk["posteriors"])
        rates = prev_rates = np.full(len(chunk), self.start)
        for momentum, gradient in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ gradient, 0, self.max_rate),
                rates,
            )
        return np.where(chunk["n_tokens"].to_numpy() > 0, rates, 0)

    def totals(self, posteriors_df: DataFrame, n_domains: int) -> np.ndarray:
        def compute_expected_tokens(chunk: pa.RecordBatch) -> np.ndarray:
            return (self.rates(chunk) * chunk["n_tokens"].to_numpy()) @ _to_matrix(
                chunk["posteriors"]
            )

        return sum_chunks(
            posteriors_df.select("n_tokens", "posteriors"),
            compute_expected_tokens,
            (n_domains,),
        )


def fit_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    tokens: str | None = None,
) -> DataFrame:
    """Fit a sampling rate per document. Token counts come from the ``tokens`` column or the word count of ``text``.

    Returns per row: ``doc_id``, ``n_tokens``, ``domain`` (the most probable, ties broken by name), ``posteriors`` by
    domain, ``rate`` and ``copies`` (the rate stochastically rounded using a row hash, so its expectation is the rate).
    Infeasible targets are approximated as closely as the bounds allow.

    Rows with no tokens, such as those with null text, get rate 0. If no known domain has a weight, all other rates are
    equal. Duplicate rows and rows with null ids are counted and returned, and duplicates get the same ``copies``. Other
    columns are ignored. Empty input produces empty output.
    """
    domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    top_domain = F.get(
        domain_names,
        F.expr("int(array_position(posteriors, array_max(posteriors))) - 1"),
    ).alias("domain")
    posteriors = F.map_from_arrays(domain_names, "posteriors").alias("posteriors")
    rates_df = _compute_sampling_rates(docs, classifier, mixture, tokens)
    return rates_df.select(
        "doc_id", "n_tokens", top_domain, posteriors, "rate", "copies"
    )


def resample_to_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    tokens: str | None = None,
) -> DataFrame:
    """Repeat each row ``copies`` times, as computed by ``fit_sampling_rates``, preserving all columns."""
    rates_df = _compute_sampling_rates(docs, classifier, mixture, tokens)
    copy_counts_df = broadcast_if_small(
        checkpoint_to_storage(
            rates_df.where("copies <> 1").select("row_key", "copies").distinct()
        )
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        content_key(docs, *_identity_columns(tokens)).alias("row_key"),
    )
    joined_df = keyed_df.join(copy_counts_df, "row_key", "left")
    return joined_df.selectExpr(
        "row", "explode(array_repeat(0, coalesce(copies, 1)))"
    ).select("row.*")


def _identity_columns(tokens: str | None) -> list[str]:
    return ["doc_id", "text", *([tokens] if tokens else [])]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, tokens: str | None
) -> DataFrame:
    posteriors_df = _compute_posteriors(docs, classifier, tokens)
    weights = np.array(
        [mixture.weights.get(domain, 0.0) for domain in classifier.domains]
    )
    state = _run_gradient_descent(posteriors_df, weights, mixture)
    rates_df = map_chunks(
        posteriors_df,
        lambda chunk: {"rate": state.rates(chunk)},
        "rate double",
        keep=posteriors_df.columns,
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "row_key"), 32) / 2.0**32
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def _compute_posteriors(
    docs: DataFrame, classifier: DomainClassifier, tokens: str | None
) -> DataFrame:
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def classify(chunk: pa.RecordBatch) -> Columns:
        posteriors, word_counts = classifier_bc.value.posteriors(chunk["text"])
        posterior_lists = RaggedArray.of_sizes(
            posteriors.ravel(), np.full(len(chunk), posteriors.shape[1])
        ).to_lists()
        return {"n_words": word_counts, "posteriors": posterior_lists}

    token_count = (
        F.greatest(docs[tokens].cast("long"), F.lit(0))
        if tokens
        else F.lit(None).cast("long")
    )
    row_key = content_key(docs, *_identity_columns(tokens))
    texts_df = spread(
        docs.select(
            "doc_id",
            row_key.alias("row_key"),
            token_count.alias("given"),
            sanitize_text(),
        )
    )
    posteriors_df = map_chunks(
        texts_df,
        classify,
        "n_words long, posteriors array<double>",
        ["doc_id", "row_key", "given"],
    )
    return checkpoint_to_storage(
        posteriors_df.selectExpr(
            "doc_id", "row_key", "coalesce(given, n_words) AS n_tokens", "posteriors"
        )
    )


def _run_gradient_descent(
    posteriors_df: DataFrame, weights: np.ndarray, mixture: Mixture
) -> _DescentState:
    """Optimize the rates under a token-weighted metric, in which a step size of 1 never overshoots."""
    state = _DescentState(min(mixture.size, mixture.max_rate), mixture.max_rate)
    if not weights.any():
        return state
    totals = prev_totals = state.totals(posteriors_df, len(weights))
    if not totals.any():
        return state
    available_tokens = totals / state.start
    targets = weights / weights.sum() * mixture.size * available_tokens.sum()
    sizes = np.maximum(np.maximum(available_tokens, targets / mixture.max_rate), 1)
    steps_since_restart = 0
    for _ in range(mixture.max_passes):
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = (totals + momentum * (totals - prev_totals) - targets) / sizes
        state = replace(state, steps=(*state.steps, (momentum, gradient)))
        totals, prev_totals = state.totals(posteriors_df, len(weights)), totals
        if np.abs(totals - prev_totals).max() <= mixture.tolerance * targets.sum():
            break
        loss_increased = ((totals - targets) ** 2 / sizes).sum() > (
            (prev_totals - targets) ** 2 / sizes
        ).sum()
        steps_since_restart = 0 if loss_increased else steps_since_restart + 1
    return state
