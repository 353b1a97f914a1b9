"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel is the cosine similarity between two texts' sets of character n-grams, of any length up to ``longest_gram``.
The Nyström method represents each text by its kernel values against a few landmark texts, so fitting reduces to
one small linear system whose terms are aggregated in Spark.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    RaggedArray,
    code_points,
    intersection_sizes,
    window_hashes,
)
from rowferry.llm.rows import (
    broadcast_if_small,
    spread,
    checkpoint_to_storage,
    sanitize_text,
)
from rowferry.llm.tasks import Columns, map_chunks, sum_chunks
from rowferry.operators.ordering import rank_rows

UNDETERMINED = "und"
# N-grams are hashed to this many bits, which bounds the spectrum and model size regardless of text length.
NGRAM_HASH_BITS = 22

_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest classifier scoring ``presence @ weights`` divided by the square root of the distinct n-gram count.

    ``weights`` has one row per landmark n-gram in ``grams``, plus a final row of zeros for out-of-vocabulary n-grams.
    It is the landmark presence matrix times the coefficients, precomputed to avoid repeating the product per batch.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        rows_per_language: int = 1000,
        landmarks: int = 256,
        longest_gram: int = 4,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Fit on the ``text`` and ``lang`` columns only, skipping rows with a null language or no letters.

        At most ``rows_per_language`` distinct, untruncated texts per language are sampled by hash. Landmarks are drawn
        from that sample evenly across languages, so ``landmarks`` must be at least the number of languages.
        """
        sample = _sample_per_language(labelled_docs, rows_per_language)
        candidates = sample.orderBy("rank", "lang").limit(landmarks + 1)
        candidate_ngrams = map_chunks(
            candidates,
            lambda chunk: {
                "grams": extract_ngram_sets(chunk["text"], longest_gram)[0].to_lists()
            },
            "grams array<int>",
            keep=["rank", "lang"],
        )
        candidate_ngrams = candidate_ngrams.toArrow().sort_by(
            [("rank", "ascending"), ("lang", "ascending")]
        )
        languages = tuple(sorted(set(candidate_ngrams["lang"].to_pylist())))
        if len(languages) > landmarks:
            raise ValueError(f"there are more languages than the {landmarks} landmarks")
        if not languages:
            return cls(
                (), longest_gram, np.empty(0, np.int32), np.zeros((1, 0), np.float32)
            )

        landmark_ngrams = RaggedArray.of_lists(
            candidate_ngrams["grams"].combine_chunks()[:landmarks]
        )
        coefficients = _ridge_coefficients(
            sample, landmark_ngrams, languages, longest_gram, ridge
        )
        vocabulary, row_indices = np.unique(landmark_ngrams.values, return_inverse=True)
        weights = np.zeros((len(vocabulary) + 1, len(languages)))
        np.add.at(
            weights,
            row_indices,
            (coefficients / np.sqrt(landmark_ngrams.sizes)[:, None])[
                landmark_ngrams.owners
            ],
        )
        return cls(languages, longest_gram, vocabulary, weights.astype(np.float32))

    def scores(self, ngram_sets: RaggedArray) -> np.ndarray:
        """Score a batch from its sparse presence matrix, returning one row per text and one column per language."""
        ngram_to_row = np.full(1 << NGRAM_HASH_BITS, len(self.grams), np.int32)
        ngram_to_row[self.grams] = np.arange(len(self.grams))
        products = ngram_sets.holding(
            self.weights.take(ngram_to_row[ngram_sets.values], axis=0)
        ).sums(np.float64)
        return products / np.sqrt(ngram_sets.sizes)[:, None]

    def classify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        ngram_sets, has_letter = extract_ngram_sets(texts, self.longest_gram)
        scores = self.scores(ngram_sets)
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[scores.argmax(1)],
                UNDETERMINED,
            ),
            "score": np.where(has_letter, scores.max(1).clip(0, 1), 0),
        }


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the top regression value, clipped to [0, 1]) for each row.

    Predictions use only ``text``, without truncation. Text that is null or has no letters yields ``und`` with score 0,
    as does all text if the model was trained on no rows. Ties resolve to the language that sorts first. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = spread(docs.select("doc_id", sanitize_text()))
    schema_ddl = "lang_pred string, score double"
    return map_chunks(
        texts,
        lambda chunk: broadcast_model.value.classify(chunk["text"]),
        schema_ddl,
        keep=["doc_id"],
    )


def extract_ngram_sets(
    texts: pa.Array, longest_gram: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's set of hashed n-grams and whether it contains a letter.

    Text is lowercased and padded with a separator at both ends. Each run of characters other than letters and
    combining marks collapses to a single separator.
    """
    chars = code_points(texts)
    char_counts = np.bincount(chars.values, minlength=1)
    char_map = np.full(len(char_counts), _WORD_SEPARATOR, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    normalized = (
        chars.holding(char_map[chars.values])
        .prefixed(_WORD_SEPARATOR)
        .suffixed(_WORD_SEPARATOR)
    )
    normalized = normalized.without_repeats(among=normalized.values == _WORD_SEPARATOR)
    windows = (
        window_hashes(normalized, length) for length in range(1, longest_gram + 1)
    )
    ngrams_by_length = [
        hashes.holding(
            (hashes.values >> (64 - NGRAM_HASH_BITS)).astype(np.int32)
        ).distinct()
        for hashes in windows
    ]
    return RaggedArray.side_by_side(ngrams_by_length).distinct(), chars.holding(
        is_letter[chars.values]
    ).sums(bool)


def cosine_kernel(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    return intersection_sizes(left, right) / np.sqrt(np.outer(left.sizes, right.sizes))


def _sample_per_language(labelled_docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample ``lang``, ``text`` and per-language ``rank``. Ranking uses hashes, so only sampled texts are shuffled."""
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text()
    ).where(F.col("lang").isNotNull())
    valid_docs = valid_docs.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    text_hashes = checkpoint_to_storage(
        valid_docs.selectExpr("lang AS _key", "draw").distinct()
    )
    ranked = rank_rows(text_hashes, ["draw"]).selectExpr(
        "_key AS lang", "draw", "_rank AS rank"
    )
    sampled_keys = broadcast_if_small(
        checkpoint_to_storage(ranked.where(F.col("rank") <= rows_per_language))
    )
    return checkpoint_to_storage(
        valid_docs.join(sampled_keys, ["lang", "draw"])
        .dropDuplicates(["lang", "draw"])
        .drop("draw")
    )


def _ridge_coefficients(
    sample: DataFrame,
    landmark_ngrams: RaggedArray,
    languages: tuple[str, ...],
    longest_gram: int,
    ridge: float,
) -> np.ndarray:
    """Regress each language's 0/1 indicator on the Nyström features. Return one coefficient row per landmark."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        cosine_kernel(landmark_ngrams, landmark_ngrams)
    )
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    n_features = whitening.shape[1]
    broadcast_basis = sample.sparkSession.sparkContext.broadcast(
        (landmark_ngrams, whitening)
    )

    def build_normal_equations(chunk: pa.RecordBatch) -> np.ndarray:
        landmark_spectra, projection = broadcast_basis.value
        features = (
            cosine_kernel(
                extract_ngram_sets(chunk["text"], longest_gram)[0], landmark_spectra
            )
            @ projection
        )
        targets = chunk["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages, object
        )
        return features.T @ np.hstack([features, targets])

    sums = sum_chunks(
        spread(sample),
        build_normal_equations,
        (n_features, n_features + len(languages)),
    )
    return whitening @ np.linalg.solve(
        sums[:, :n_features] + ridge * np.eye(n_features), sums[:, n_features:]
    )
