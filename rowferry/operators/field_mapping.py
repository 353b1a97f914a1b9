"""Infer the target column of a pushed field from its values alone.

Each value is hashed into a few features (traits) from a bounded vocabulary. A column's profile is the
frequency distribution of traits over its known values, and a field is mapped to the column with the most
similar profile by Bhattacharyya coefficient. After one counting pass, only profiles are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from rowferry.functions.convert import convert_token
from rowferry.functions.sql import array_of, literal
from rowferry.model import Catalog
from rowferry.operators.frames import (
    extend,
    with_expensive_columns,
    skew_join,
    aggregate_by,
)
from rowferry.operators.lines import case_by_table, with_parsed_fields
from rowferry.sources.storage import materialize

TRAIT_VALUES = 1024
_LETTERS = r"[\p{L}\p{M}]+"
_FIELD_KEYS = ["table_name", "field_name"]

# Numeric and temporal traits use parsed values, since senders format the same value in many ways.
# The first trait is constant: it provides the value count and ensures that any two profiles overlap.
_TRAITS = (
    "0",
    f"""CASE WHEN number IS NOT NULL THEN IF(number = rint(number), 'whole', 'fraction')
             WHEN day IS NOT NULL THEN IF(moment IS NULL, 'day', 'moment')
             ELSE regexp_replace(regexp_replace(token, {literal(_LETTERS)}, 'a'), '[0-9]+', '9') END""",
    """CASE WHEN number IS NOT NULL THEN concat('size ', rint(signum(number) * log2(abs(number) + 1)))
            WHEN day IS NOT NULL THEN concat('year ', year(day))
            ELSE concat('length ', rint(2 * log2(length(token)))) END""",
    """CASE WHEN number IS NOT NULL THEN concat('size ', rint(signum(number) * 6 * log2(abs(number) + 1)))
            WHEN day IS NOT NULL THEN concat('hours ', hour(moment) DIV 2)
            ELSE token END""",
)


def count_traits(lines: DataFrame, example_condition: str) -> DataFrame:
    """Count the traits of non-null field values, separating training examples by ``example_condition``."""
    parsed = extend(with_parsed_fields(lines), is_example=example_condition)
    values = parsed.selectExpr(
        "table_name", "is_example", "explode(fields) AS (field_name, token)"
    )
    looks_like_number, looks_like_date = (
        "token RLIKE '^:?[-+#0-9]'",
        "token RLIKE '^:[0-9]{4}-'",
    )
    number_expr = f"coalesce({convert_token('token', LongType())}, {convert_token('token', DoubleType())})"
    typed_values = with_expensive_columns(
        values.where("token IS NOT NULL"),
        number=f"IF({looks_like_number} AND NOT {looks_like_date}, {number_expr}, NULL)",
        day=f"IF({looks_like_date}, {convert_token('token', DateType())}, NULL)",
        moment=f"IF({looks_like_date}, {convert_token('token', TimestampNTZType())}, NULL)",
    )
    trait_ids = [
        f"{index * TRAIT_VALUES} + pmod(hash({trait}), {TRAIT_VALUES})"
        for index, trait in enumerate(_TRAITS)
    ]
    traits = typed_values.selectExpr(
        *_FIELD_KEYS, "is_example", f"explode({array_of(trait_ids)}) AS trait"
    )
    return materialize(
        aggregate_by(
            traits, [*_FIELD_KEYS, "is_example", "trait"], occurrences="count(*)"
        )
    )


def _build_profiles(trait_counts: DataFrame) -> DataFrame:
    totals = trait_counts.where(f"trait < {TRAIT_VALUES}").selectExpr(
        *_FIELD_KEYS, "occurrences AS value_count"
    )
    frequency_expr = f"occurrences / value_count / {len(_TRAITS)} AS share"
    return trait_counts.join(totals, _FIELD_KEYS).selectExpr(
        *_FIELD_KEYS, "value_count", "trait", frequency_expr
    )


def learn_profiles(trait_counts: DataFrame, catalog: Catalog) -> DataFrame:
    """Fit each column's trait frequencies (``learned_share``) from example fields that match its name exactly."""
    columns = case_by_table(catalog.tables, lambda table: table.names)
    examples = trait_counts.where(
        f"is_example AND array_contains({columns}, field_name)"
    )
    return _build_profiles(examples).selectExpr(
        "table_name", "field_name AS column_name", "trait", "share AS learned_share"
    )


def predict_columns(trait_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_column`` for each non-example field, with the profile overlap as ``confidence``."""
    joined_profiles = skew_join(
        _build_profiles(trait_counts.where("NOT is_example")),
        model,
        ["table_name", "trait"],
        "left",
    )
    # Decimal addition is order-independent, which keeps scores deterministic across runs.
    overlap = "sum(CAST(sqrt(share * learned_share) AS decimal(18, 12)))"
    scores = aggregate_by(
        joined_profiles, [*_FIELD_KEYS, "value_count", "column_name"], overlap=overlap
    )
    best_matches = aggregate_by(
        scores, [*_FIELD_KEYS, "value_count"], best="max(struct(overlap, column_name))"
    )
    confidence = "least(CAST(coalesce(best.overlap, 0) AS double), 1D)"
    return best_matches.selectExpr(
        *_FIELD_KEYS,
        "value_count",
        "best.column_name AS predicted_column",
        f"{confidence} AS confidence",
    )
