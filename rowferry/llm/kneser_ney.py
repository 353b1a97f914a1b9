"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

All n-grams in the input are counted, without pruning. The model is a table of shards, each holding a sorted array of
64-bit n-gram hashes and parallel weight arrays. For an n-gram ``g`` with context ``h``,

    p(g) = (kept[g] + spare[h] * p(g without its oldest symbol)) / total[h]

where ``kept`` is the discounted count, and ``total`` and ``spare`` sum the counts and discounts of all n-grams with
context ``h``. ``freed`` is the marginal discount of an n-gram's last occurrence. The base case is the empty n-gram,
whose ``kept`` is the uniform probability over the vocabulary plus one unknown symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.llm.arrays import (
    RaggedArray,
    code_points,
    xxhash64,
    window_hashes,
    word_hashes,
)
from rowferry.llm.rows import spread, checkpoint_to_storage, sanitize_text
from rowferry.llm.tasks import Columns, aggregate_chunks, map_chunks
from rowferry.operators.frames import (
    collect_scalar,
    skew_join,
    aggregate_by,
    union_all,
    unpivot,
)

UNITS: dict[str, Callable[[pa.Array], RaggedArray]] = {
    "characters": code_points,
    "words": word_hashes,
}
# Broadcast threshold, in entries of 24 bytes each. Larger models are joined to the texts instead.
MAX_BROADCAST_ENTRIES = 4_000_000

# Start- and end-of-text sentinels, outside the Unicode code point range.
_BEGIN, _END = 0x110000, 0x110001
_WEIGHT_COLUMNS = ("kept", "freed", "total", "spare")
_SPARK_HASH_SEED = np.uint64(42)
_ROUNDING_TOLERANCE = 1e-6
_SHARD_ENTRIES = 1 << 13
_COUNT_BUFFER_ROWS = 1 << 19
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class TextMetrics:
    """Extra columns computed during scoring to avoid a second pass over the texts."""

    columns: str
    compute: Callable[[pa.Array], Columns]


@dataclass(frozen=True)
class NGramConfig:
    """N-gram order and unit (characters or words)."""

    order: int = 4
    unit: str = "characters"

    def __post_init__(self):
        if self.order < 1 or self.unit not in UNITS:
            raise ValueError(
                f"order must be at least 1, and unit one of {', '.join(UNITS)}"
            )

    def find(self, chunk: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's n-gram ids, and one row per id holding the language and then the symbols, newest first."""
        symbols = (
            UNITS[self.unit](chunk["text"])
            .suffixed(_END)
            .prefixed(_BEGIN, self.order - 1)
        )
        windows = window_hashes(symbols, self.order)
        languages = chunk["language"].to_numpy().view(np.uint64)
        ngram_ids, positions = _factorize(
            windows.values ^ np.repeat(languages, windows.sizes)
        )
        text_indices = np.searchsorted(windows.offsets, positions, "right") - 1
        end_positions = positions + (text_indices + 1) * (self.order - 1)
        ngram_columns = [
            languages[text_indices],
            *(symbols.values[end_positions - lag] for lag in range(self.order)),
        ]
        return windows.holding(ngram_ids), np.column_stack(ngram_columns)

    def tally(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Pre-aggregate n-gram counts within a task, flushing partial counts whenever the buffer fills."""
        ngrams = np.empty((0, self.order + 1), np.uint64)
        counts = np.empty(0)
        for chunk in chunks:
            if len(ngrams) > _COUNT_BUFFER_ROWS:
                yield self._columns(ngrams, counts)
                ngrams, counts = ngrams[:0], counts[:0]
            encoded_texts, chunk_ngrams = self.find(chunk)
            ngrams = np.concatenate([ngrams, chunk_ngrams])
            ngram_ids, positions = _factorize(
                _prefix_hashes(ngrams[:, 0], ngrams[:, 1:])[-1]
            )
            ngrams = ngrams[positions]
            counts = np.bincount(
                ngram_ids, np.concatenate([counts, np.bincount(encoded_texts.values)])
            )
        yield self._columns(ngrams, counts)

    @property
    def names(self) -> list[str]:
        return [f"back_{lag}" for lag in range(self.order)]

    def _columns(self, ngrams: np.ndarray, counts: np.ndarray) -> Columns:
        return dict(
            zip(["language", *self.names], ngrams.view(np.int64).T, strict=True)
        ) | {"count": counts}


@dataclass(frozen=True)
class _WeightLookup:
    """In-memory lookup table from sorted n-gram hashes to their weights."""

    keys: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def of(cls, columns: Columns) -> _WeightLookup:
        return cls(
            columns["key"].to_numpy(),
            {name: columns[name].to_numpy() for name in _WEIGHT_COLUMNS},
        )

    def look_up(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """Return the named weights for each key, or 0 for missing keys."""
        if not len(self.keys):
            return [np.zeros(len(keys)) for _ in names]
        unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        positions = np.minimum(
            np.searchsorted(self.keys, unique_keys), len(self.keys) - 1
        )
        found = self.keys[positions] == unique_keys
        return [
            np.where(found, self.weights[name][positions], np.float64(0))[inverse]
            for name in names
        ]

    def probabilities(self, ngrams: np.ndarray, leave_one_out: bool) -> np.ndarray:
        """Return each n-gram's probability, or NaN if its language was not seen in training.

        With ``leave_one_out``, removing an n-gram's only occurrence also decrements the count at the next lower order.
        """
        order_keys = _keys_by_order(ngrams)
        result = np.zeros(len(ngrams))
        backoff_weight = np.ones(len(ngrams))
        decrement = np.full(len(ngrams), leave_one_out)
        for ngram_keys, context_keys in reversed(order_keys):
            (discounted_count, marginal_discount), (total, discount_mass) = (
                self.look_up(ngram_keys, "kept", "freed"),
                self.look_up(context_keys, "total", "spare"),
            )
            decrement &= discounted_count > 0
            discounted_count = discounted_count - decrement * (1 - marginal_discount)
            total = total - decrement
            discount_mass = discount_mass - decrement * marginal_discount
            decrement &= discounted_count < _ROUNDING_TOLERANCE
            result += np.where(
                decrement, 0, backoff_weight * discounted_count / np.maximum(total, 1)
            )
            backoff_weight *= np.where(
                total > 0, discount_mass / np.maximum(total, 1), 1
            )
        (uniform,) = self.look_up(order_keys[0][1], "kept")
        return np.where(uniform > 0, result + backoff_weight * uniform, np.nan)


@dataclass(frozen=True)
class KneserNeyModel:
    """A sharded Kneser-Ney model.

    ``shards`` has a ``shard`` id, a ``key`` array and one array per weight. Write it to storage to save the model.
    """

    shards: DataFrame
    grams: NGramConfig

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        config: NGramConfig = NGramConfig(),
        only: Callable[[pa.Array], np.ndarray] | None = None,
    ) -> KneserNeyModel:
        """Train a model per ``lang`` on the full ``text`` of each row, optionally filtered by the ``only`` predicate.

        A null ``lang`` is treated as a separate language, and null text as empty.
        """

        def count_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            return config.tally(
                chunk.filter(only(chunk["text"])) if only else chunk for chunk in chunks
            )

        group_keys = ["language", *config.names]
        schema_ddl = ", ".join(f"{name} long" for name in [*group_keys, "count"])
        partial_counts = aggregate_chunks(
            _prepare_texts(docs), count_partition, schema_ddl, _CHUNK_BYTES
        )
        counts = checkpoint_to_storage(
            _add_continuation_counts(
                checkpoint_to_storage(
                    aggregate_by(partial_counts, group_keys, count="sum(count)")
                ),
                config.names,
            )
        )
        shard_bits = max((counts.count() // _SHARD_ENTRIES).bit_length(), 1)
        entries = _compute_weights(counts).withColumn(
            "shard", F.shiftright("key", 64 - shard_bits)
        )
        shards = aggregate_by(
            entries,
            ["shard"],
            entry=f"sort_array(collect_list(struct(key, {', '.join(_WEIGHT_COLUMNS)})))",
        )
        return cls(
            checkpoint_to_storage(
                shards.select(
                    "shard", "entry.key", *(f"entry.{name}" for name in _WEIGHT_COLUMNS)
                )
            ),
            config,
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        leave_one_out: bool = False,
        also: TextMetrics | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns, ``n_grams`` and ``log_perplexity`` for each row.

        ``n_grams`` counts the symbols plus the end sentinel. ``log_perplexity`` is NaN for an unknown language.

        With ``leave_one_out``, each n-gram is scored with its count reduced by one. Use this when scoring the training
        data, where rare n-grams would otherwise inflate their own probability.
        """
        config = self.grams
        texts = _prepare_texts(docs, keep)
        schema_ddl = "n_grams long, log_perplexity double" + (
            f", {also.columns}" if also else ""
        )

        def score_chunk(chunk: pa.RecordBatch, lookup: _WeightLookup) -> Columns:
            ngram_ids, ngrams = config.find(chunk)
            surprisals = -np.log(lookup.probabilities(ngrams, leave_one_out))
            total_surprisal = ngram_ids.holding(surprisals[ngram_ids.values]).sums(
                np.float64
            )
            metrics = also.compute(chunk["text"]) if also else {}
            return {
                "n_grams": ngram_ids.sizes,
                "log_perplexity": total_surprisal / ngram_ids.sizes,
                **metrics,
            }

        if (collect_scalar(self.shards, "sum(size(key))") or 0) > MAX_BROADCAST_ENTRIES:
            return self._score_by_join(texts, score_chunk, schema_ddl, keep)
        shards = self.shards.toArrow().sort_by("shard")
        lookup = _WeightLookup.of(
            {name: pc.list_flatten(shards[name]) for name in ("key", *_WEIGHT_COLUMNS)}
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
        return map_chunks(
            texts,
            lambda chunk: score_chunk(chunk, broadcast_lookup.value),
            schema_ddl,
            keep,
            _CHUNK_BYTES,
        )

    def _score_by_join(
        self,
        texts: DataFrame,
        score_chunk: Callable,
        schema_ddl: str,
        keep: Sequence[str],
    ) -> DataFrame:
        """Score texts in blocks, joining each block's distinct keys to the model to fetch only the entries it needs."""
        config = self.grams

        def assign_block_ids(chunks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for block_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield {name: chunk[name] for name in chunk.column_names} | {
                    "_block": np.full(len(chunk), block_id)
                }

        def extract_join_keys(block: pa.Table) -> pa.Table:
            keys = np.unique(
                _keys_by_order(config.find(_to_record_batch(block))[1])
            ).view(np.int64)
            return pa.table(
                {"_block": np.full(len(keys), block["_block"][0].as_py()), "key": keys}
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            result = score_chunk(
                _to_record_batch(block), _WeightLookup.of(entries.sort_by("key"))
            )
            return pa.table({name: block[name] for name in keep} | result)

        blocks = checkpoint_to_storage(
            aggregate_chunks(
                texts,
                assign_block_ids,
                StructType([*texts.schema]).add("_block", "long"),
                _CHUNK_BYTES,
            )
        )
        block_keys = blocks.groupBy("_block").applyInArrow(
            extract_join_keys, "_block long, key long"
        )
        block_weights = skew_join(
            block_keys,
            self.shards.select(F.inline(F.arrays_zip("key", *_WEIGHT_COLUMNS))),
            ["key"],
        )
        schema = StructType(
            [*(blocks.schema[name] for name in keep), *StructType.fromDDL(schema_ddl)]
        )
        return (
            blocks.groupBy("_block")
            .cogroup(block_weights.groupBy("_block"))
            .applyInArrow(score_block, schema)
        )


def _prepare_texts(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return spread(
        docs.select(*keep, F.xxhash64("lang").alias("language"), sanitize_text())
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as integer codes. Return each element's code and one representative position per code."""
    codes, uniques = pd.factorize(hashes, size_hint=1 << 16)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def _prefix_hashes(languages: np.ndarray, symbols: np.ndarray) -> list[np.ndarray]:
    """Hash every prefix of the symbols, starting with the empty one, matching Spark's ``xxhash64(language, ...)``."""
    empty_prefix_hash = xxhash64(languages, _SPARK_HASH_SEED)
    return list(
        accumulate(
            symbols.T,
            lambda key, symbol: xxhash64(symbol, key),
            initial=empty_prefix_hash,
        )
    )


def _keys_by_order(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the keys of the n-gram suffixes and of their contexts for each order, starting with unigrams."""
    return list(
        zip(
            _prefix_hashes(ngrams[:, 0], ngrams[:, 1:])[1:],
            _prefix_hashes(ngrams[:, 0], ngrams[:, 2:]),
            strict=True,
        )
    )


def _add_continuation_counts(
    counts: DataFrame, symbol_columns: Sequence[str]
) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    counts_by_order = []
    for n in range(len(symbol_columns), 0, -1):
        key = F.xxhash64("language", *symbol_columns[:n])
        context = F.xxhash64("language", *symbol_columns[1:n])
        counts_by_order.append(
            counts.select(
                "language",
                F.lit(n).alias("n"),
                key.alias("key"),
                context.alias("context"),
                "count",
            )
        )
        counts = counts.groupBy("language", *symbol_columns[: n - 1]).count()
    return union_all(counts_by_order)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts 0, 1, 2 and 3+ by language and order, using half the count if data is too sparse."""
    counts_of_counts = aggregate_by(
        counts,
        ["language", "n"],
        **{f"n{k}": f"count_if(count = {k})" for k in range(1, 5)},
    )
    estimates = {
        k: f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    }
    discounts = [
        f"IF({estimate} > 0 AND {estimate} < {k}, {estimate}, {k} / 2)"
        for k, estimate in estimates.items()
    ]
    return checkpoint_to_storage(
        counts_of_counts.selectExpr(
            "language", "n", f"array(0, {', '.join(discounts)}) AS discounts"
        )
    )


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute the model weights, with one row per n-gram or context key."""
    with_discounts = skew_join(counts, _estimate_discounts(counts), ["language", "n"])
    discount, previous_discount = (
        f"discounts[int(least({count}, 3))]" for count in ("count", "count - 1")
    )
    defaults = dict.fromkeys([*_WEIGHT_COLUMNS, "symbols"], "0D")
    ngram_exprs = {
        "key": "key",
        "kept": f"count - {discount}",
        "freed": f"{discount} - {previous_discount}",
    }
    context_exprs = {
        "key": "context",
        "total": "count",
        "spare": discount,
        "symbols": "int(n = 1)",
    }
    agg_exprs = {name: f"float(sum({name}))" for name in _WEIGHT_COLUMNS}
    agg_exprs["kept"] = "float(IF(sum(symbols) > 0, 1 / (sum(symbols) + 1), sum(kept)))"
    return aggregate_by(
        unpivot(with_discounts, [], [defaults | ngram_exprs, defaults | context_exprs]),
        ["key"],
        **agg_exprs,
    )
