"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives wrong counts because tokens merge across boundaries. Instead, each token's character
span is interval-joined to the sections, and an attribution rule allocates tokens that overlap multiple sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import RaggedArray, is_utf8_start_byte, utf8_bytes
from rowferry.llm.rows import spread, sanitize_text
from rowferry.llm.tasks import Columns, map_chunks

# Pre-tokenization pattern for byte-level BPE; merges happen only within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class SpanTokenizer:
    """A byte-level BPE tokenizer that reports the character span of each token."""

    ranks: dict[bytes, int]
    pattern: str
    characters_begun: np.ndarray
    starts_inside_character: np.ndarray

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> SpanTokenizer:
        """Load a ``.tiktoken`` rank file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        token_bytes = utf8_bytes(pa.array(list(ranks), pa.binary()))
        ids = list(ranks.values())
        start_byte_counts, starts_mid_char = np.zeros((2, max(ids) + 1), np.int64)
        start_byte_counts[ids] = token_bytes.holding(
            is_utf8_start_byte(token_bytes.values)
        ).sums()
        starts_mid_char[ids] = [b"\x80" <= token < b"\xc0" for token in ranks]
        return cls(ranks, pattern, start_byte_counts, starts_mid_char)

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return RaggedArray.of_sizes(np.concatenate(ids), [len(row) for row in ids])

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end code point offsets for consecutive tokens, including partially covered characters."""
        start_byte_counts = self.characters_begun[ids]
        ends = np.cumsum(start_byte_counts)
        return ends - start_byte_counts - self.starts_inside_character[ids], ends

    def _ids(self, text: str) -> np.ndarray:
        """Encode a text, pre-tokenizing in Python if tiktoken overflows its stack (e.g. on a run of 1M spaces)."""
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            pretokens = (match[0] for match in regex.finditer(self.pattern, text))
            return np.fromiter(
                chain.from_iterable(map(self._merging.encode_ordinary, pretokens)),
                np.uint32,
            )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merging", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def _argmax_shares(merit: RaggedArray) -> np.ndarray:
    shares = np.zeros(len(merit.values))
    shares[np.lexsort((-merit.values, merit.owners))[merit.offsets[:-1]]] = 1
    return shares


# Each rule maps a boundary-crossing token's character overlap with each section to that section's share of the token.
ATTRIBUTION_RULES: dict[str, Callable[[RaggedArray], np.ndarray]] = {
    "first": lambda overlap: _argmax_shares(
        overlap.holding(np.zeros_like(overlap.values))
    ),
    "last": lambda overlap: _argmax_shares(
        overlap.holding(np.arange(len(overlap.values)))
    ),
    "majority": _argmax_shares,
    "proportional": lambda overlap: overlap.values
    / np.repeat(overlap.sums(), overlap.sizes),
}


def sections_by_paragraph(docs: DataFrame) -> DataFrame:
    """Build one ``attribute_tokens`` section per line, newline included: ``lead`` for the first, then ``body``."""

    def to_section(line: Column, index: Column) -> Column:
        name = F.when(index == 0, "lead").otherwise("body")
        return F.struct(name.alias("name"), (F.length(line) + 1).alias("length"))

    return docs.select(
        "doc_id",
        "text",
        F.transform(F.split(sanitize_text(), "\n"), to_section).alias("sections"),
    )


def sections_by_field(df: DataFrame, *fields: str, separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` for ``attribute_tokens``, with one section per field including its trailing separator."""
    texts = [sanitize_text(name) for name in fields]
    sections = [
        F.struct(
            F.lit(name).alias("name"), (F.length(text) + len(separator)).alias("length")
        )
        for name, text in zip(fields, texts, strict=True)
    ]
    return df.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*sections).alias("sections"),
    )


def attribute_tokens(
    docs: DataFrame, tokenizer: SpanTokenizer, rule: str = "majority"
) -> DataFrame:
    """Count the tokens in each ``text`` and in its ``sections``, consecutive spans given as ``(name, length)``.

    A token that overlaps multiple sections is attributed to the ``first``, the ``last``, or the one with the
    ``majority`` of its characters (the earliest on a tie), or is split among them in ``proportional`` shares.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_tokens``, ``n_unassigned`` (tokens
    after the last section) and ``sections`` as ``(name, start, end, n_tokens, n_crossing)``, with 0-based code point
    offsets. Section and unassigned counts always sum to the document total. Null text is treated as empty, and long
    text is not truncated. Null ``sections`` is treated as empty, null or negative lengths as 0, and sections are
    clipped to the end of the text. Other columns are ignored. Empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    sections = F.coalesce("sections", F.array())
    lengths = F.transform(
        sections["length"], lambda length: F.greatest(length, F.lit(0)).cast("long")
    )
    counts_df = map_chunks(
        spread(
            docs.select(
                "doc_id",
                sanitize_text(),
                sections["name"].alias("name"),
                lengths.alias("lengths"),
            )
        ),
        lambda chunk: _attribute_chunk(
            chunk["text"],
            RaggedArray.of_lists(chunk["lengths"]),
            tokenizer_bc.value,
            rule,
        ),
        "total long, n_unassigned long, start array<long>, end array<long>, n_crossing array<long>, "
        f"n_tokens array<{'double' if rule == 'proportional' else 'long'}>",
        keep=["doc_id", "name"],
    )
    sections = F.arrays_zip("name", "start", "end", "n_tokens", "n_crossing")
    return counts_df.select(
        "doc_id",
        F.col("total").alias("n_tokens"),
        "n_unassigned",
        sections.alias("sections"),
    )


def _attribute_chunk(
    texts: pa.Array, sections: RaggedArray, tokenizer: SpanTokenizer, rule: str
) -> Columns:
    """Attribute tokens to sections in one interval join, using offsets into the chunk's concatenated texts."""
    tokens = tokenizer.encode(texts)
    token_start, token_end = tokenizer.spans(tokens.values)
    text_sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    doc_idx = sections.owners
    offsets = np.concatenate([[0], np.cumsum(sections.values)])
    start, end = np.minimum(
        [offsets[:-1], offsets[1:]] - offsets[sections.offsets][doc_idx],
        text_sizes[doc_idx],
    )
    global_start, global_end = [start, end] + (np.cumsum(text_sizes) - text_sizes)[
        doc_idx
    ]

    first_token = np.searchsorted(token_end, global_start, "right")
    overlapping = RaggedArray.of_ranges(
        first_token,
        np.where(
            start < end, np.searchsorted(token_start, global_end) - first_token, 0
        ),
    )
    sections_per_token = np.bincount(overlapping.values, minlength=len(token_end))
    crossing = overlapping.where(sections_per_token[overlapping.values] > 1)

    token, section = crossing.values, crossing.owners
    overlap = np.minimum(token_end[token], global_end[section]) - np.maximum(
        token_start[token], global_start[section]
    )
    shares = ATTRIBUTION_RULES[rule](
        RaggedArray.of_sizes(overlap, sections_per_token[sections_per_token > 1])
    )
    token_counts = (
        overlapping.sizes - crossing.sizes + crossing.holding(shares).sums(np.float64)
    )
    per_section = {
        "start": start,
        "end": end,
        "n_tokens": token_counts,
        "n_crossing": crossing.sizes,
    }
    return {
        "total": tokens.sizes,
        "n_unassigned": tokens.holding(sections_per_token == 0).sums(),
        **{
            name: sections.holding(values).to_lists()
            for name, values in per_section.items()
        },
    }
