"""Test documents. All text is synthetic, and any garbled text is intentional."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import create_df

# Extra columns whose names collide with the operators' computed or intermediate columns.
CONFLICTING_COLUMNS = "row row_key key lines positions count n_words n_tokens kept copies rate score language _block".split()


def generate_text(
    seed,
    num_words,
    syllables=("an", "er", "th", "on", "ing", "re", "st", "ly", "ha", "ble"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 25) for seed in range(100, 2100))
EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", "en"),
    (3, " \t\r\n\v\f\n", None),
    (4, generate_text(4, 60), "en"),
    (4, generate_text(4, 60), "en"),
    (4, generate_text(5, 60), "en"),
    (5, generate_text(4, 60), "en"),
    (None, generate_text(4, 60), "en"),
    (None, generate_text(6, 40), None),
    (None, None, None),
    (-7, "one", "en"),
    (8, "12 34 !?", "en"),
    (
        9,
        "  Ünï😀𠀀code ▁mark\x00 <|endoftext|> <s> é\r\n\r\n日本語のテキスト end  ",
        "ja",
    ),
    (2**62, LONG_TEXT, "en"),
    (11, "x" * 5000, "en"),
]


def make_documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples and add ``CONFLICTING_COLUMNS``."""
    docs = create_df(
        spark,
        [(*row, "en")[:3] for row in rows],
        "doc_id long, text string, lang string",
    )
    metadata_columns = {
        "source": F.when(F.col("doc_id") > 3, "web"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs.withColumns(
        metadata_columns | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
