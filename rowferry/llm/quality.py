"""Reject documents by two base rules and by a band of n-gram perplexity for each language.

Boilerplate and keyword padding are more predictable than their language's prose and fall below the band. Gibberish,
symbol soup and text in another language lie above it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    RaggedArray,
    xxhash64,
    is_utf8_start_byte,
    utf8_bytes,
    window_hashes,
    word_hashes,
)
from rowferry.llm.kneser_ney import NGramConfig, KneserNeyModel, TextMetrics
from rowferry.llm.rows import (
    content_key,
    deduplicate_by_key,
    filter_by_keys,
    checkpoint_to_storage,
)
from rowferry.llm.tasks import Columns
from rowferry.operators.frames import extend, skew_join, aggregate_by

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_WORDS_PER_SYMBOL = 10
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_STARTS_WORD_CHARACTER = is_utf8_start_byte(_BYTES) & ~np.isin(
    _BYTES, list(b" \t\n\v\f\r")
)
_IDENTITY_COLUMNS = ("doc_id", "lang", "text")


@dataclass(frozen=True)
class PerplexityBands:
    """How far log perplexity may lie ``below`` and ``above`` its language's median, as shares of that median.

    A short text's perplexity is a mean of few terms, so its band is wider by ``noise`` over the root of their number. A
    language with fewer than ``fewest_texts`` different ones past the base rules has no reliable median, and no band.
    """

    below: float = 0.2
    above: float = 0.5
    noise: float = 2.0
    fewest_texts: int = 10


def fit_prose_model(
    docs: DataFrame, grams: NGramConfig = NGramConfig()
) -> KneserNeyModel:
    """Count all of a corpus's prose: each different text that passes the base rules and has ten words to a symbol.

    A model that learned the junk too would find it ordinary, and one that counted copies would know them by heart.
    """

    def is_prose(texts: pa.Array) -> np.ndarray:
        measures = _compute_base_metrics(texts)
        has_few_symbols = (
            MIN_WORDS_PER_SYMBOL * measures["n_symbols"] <= measures["n_words"]
        )
        return has_few_symbols & ~_fails_base_rules(
            measures["n_words"], measures["n_repeat_words"]
        )

    texts = docs.select("lang", "text")
    return KneserNeyModel.count(
        deduplicate_by_key(texts, content_key(texts, "lang", "text")),
        grams,
        only=is_prose,
    )


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """Measure and judge every whole ``text``, with the model of its ``lang``; by default their ``prose_model``.

    Returns one row per input row, repeated rows and null ids included. Words lie between ASCII white space.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters of ``#*$%&|<>``)
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside five-word windows that the text has more than once
    - ``base_failed``: under ten words, or over a fifth of them repeated
    - ``kept``: not ``base_failed``, and ``perplexity`` from ``lowest_perplexity`` to ``highest_perplexity`` inclusive

    A null text is empty and fails the base rules. A null language is a language of its own. Where there is no band, or
    the model lacks the language, the base rules decide alone. Other columns are ignored, and no rows give no rows.
    """
    return _compute_quality_flags(docs, model, bands).drop("row_key")


def filter_by_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    bands: PerplexityBands = PerplexityBands(),
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns. Rows that share an id are judged apart."""
    rejected = (
        _compute_quality_flags(docs, model, bands).where("NOT kept").select("row_key")
    )
    return filter_by_keys(
        docs, content_key(docs, *_IDENTITY_COLUMNS), rejected, "left_anti"
    )


def _compute_quality_flags(
    docs: DataFrame, model: KneserNeyModel | None, bands: PerplexityBands
) -> DataFrame:
    keyed = docs.select(
        *_IDENTITY_COLUMNS, content_key(docs, *_IDENTITY_COLUMNS).alias("row_key")
    )
    base = TextMetrics(
        ", ".join(f"{name} long" for name in BASE_COLUMNS), _compute_base_metrics
    )
    scores = (model or fit_prose_model(docs)).score(
        keyed, ["doc_id", "lang", "row_key"], leave_one_out=not model, also=base
    )
    scores = extend(
        checkpoint_to_storage(scores),
        language="xxhash64(lang)",
        log_perplexity="nanvl(log_perplexity, NULL)",
    )
    scores = scores.withColumn(
        "base_failed", _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    )
    different = (
        scores.where("NOT base_failed").select("language", "log_perplexity").distinct()
    )
    # Rounding bounds the different values that the exact median has to hold, however many documents there are.
    medians = aggregate_by(
        different,
        ["language"],
        median="median(round(log_perplexity, 3))",
        texts="count(*)",
    )
    reliable = checkpoint_to_storage(
        medians.where(F.col("texts") >= bands.fewest_texts)
    )
    median = F.col("median")
    leeway = bands.noise / F.sqrt("n_grams")
    lowest = median * (1 - bands.below - leeway)
    highest = median * (1 + bands.above + leeway)
    in_band = F.coalesce(F.col("log_perplexity").between(lowest, highest), F.lit(True))
    return skew_join(scores, reliable, ["language"], "left").select(
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & in_band).alias("kept"),
        "lang",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(lowest).alias("lowest_perplexity"),
        F.exp(highest).alias("highest_perplexity"),
        "row_key",
    )


def _fails_base_rules(words, repeated_words):
    """For arrays or columns."""
    return (words < MIN_WORDS) | (100 * repeated_words > MAX_REPEATED_PERCENT * words)


def _compute_base_metrics(texts: pa.Array) -> Columns:
    data = utf8_bytes(texts)
    words = word_hashes(texts)
    return {
        "n_words": words.sizes,
        "word_chars": data.holding(_STARTS_WORD_CHARACTER[data.values]).sums(),
        "n_symbols": data.holding(_IS_SYMBOL[data.values]).sums(),
        "n_dup_lines": [_count_duplicate_lines(text.tobytes()) for text in data],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Each repeated window adds the words that the repeated window before it in its text has not covered."""
    windows = window_hashes(words, REPEAT_WINDOW)
    in_own_text = windows.values ^ np.repeat(
        xxhash64(np.arange(len(words))), windows.sizes
    )
    starts = RaggedArray.of_ranges(words.offsets[:-1], windows.sizes).where(
        pd.Index(in_own_text).duplicated(keep=False)
    )
    return starts.holding(
        np.minimum(np.diff(starts.values, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    ).sums()
