"""Soft domain classification of texts, using a naive Bayes model trained with Spark on a labelled table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray, word_hashes
from rowferry.llm.rows import spread, checkpoint_to_storage, sanitize_text
from rowferry.llm.tasks import sum_chunks

WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 256
# Weight of the pooled word distribution mixed into each domain's, so that no single word can rule out a domain.
_SMOOTHING = 0.2


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier over hashed words.

    ``evidence`` holds log-likelihood ratios against the pooled distribution, with one row per word bucket and one
    column per domain.

    Words are far from independent, so plain naive Bayes is overconfident on long texts. A text's mean evidence is
    therefore weighted as at most ``sharpness`` words, which lets a mixed-domain text keep some probability in each.
    """

    domains: tuple[str, ...]
    evidence: np.ndarray
    sharpness: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, sharpness: float = 8.0) -> DomainClassifier:
        """Fit the classifier from per-``domain`` word counts over the full ``text`` of each row.

        Rows with a null domain or no words are ignored.
        """
        train_df = labelled_df.select(F.col("domain").cast("string"), sanitize_text())
        train_df = checkpoint_to_storage(
            train_df.where(F.col("domain").isNotNull() & F.col("text").rlike(r"\S"))
        )
        domains = sorted(
            row.domain
            for row in train_df.select("domain").distinct().take(MAX_DOMAINS + 1)
        )
        if len(domains) > MAX_DOMAINS:
            raise ValueError(f"there are more than {MAX_DOMAINS} domains")
        shape = (WORD_BUCKETS, len(domains))
        if not domains:
            return cls((), np.zeros(shape, np.float32), sharpness)

        def count_words(chunk: pa.RecordBatch) -> np.ndarray:
            words = _word_buckets(chunk["text"])
            domain_indices = np.repeat(
                pc.index_in(chunk["domain"], pa.array(domains)).to_numpy(), words.sizes
            )
            return np.bincount(
                words.values * shape[1] + domain_indices, minlength=shape[0] * shape[1]
            ).reshape(shape)

        counts = sum_chunks(spread(train_df), count_words, shape)
        frequencies = counts / counts.sum(0)
        pooled = frequencies.mean(1, keepdims=True)
        ratios = np.divide(frequencies, pooled, out=np.ones(shape), where=pooled > 0)
        return cls(
            tuple(domains),
            np.log(_SMOOTHING + (1 - _SMOOTHING) * ratios).astype(np.float32),
            sharpness,
        )

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's domain probabilities under a uniform prior, and its word count."""
        words = _word_buckets(texts)
        evidence = words.holding(self.evidence.take(words.values, axis=0)).sums(
            np.float64
        )
        evidence *= (self.sharpness / np.maximum(words.sizes, self.sharpness))[:, None]
        odds = np.exp(evidence - evidence.max(1, keepdims=True, initial=-np.inf))
        return odds / odds.sum(1, keepdims=True), words.sizes


def _word_buckets(texts: pa.Array) -> RaggedArray:
    words = word_hashes(texts)
    return words.holding((words.values % WORD_BUCKETS).astype(np.int64))
