import json
import sqlite3

import pytest
from hypothesis import strategies as st
from rowferry.operators.integrity import audit_relations, audit_tables
from rowferry.plans.film_hire import stored
from tests.small_tables import SHELF
from tests.support import collect_sorted_tuples


def test_composite_keys_are_audited_as_a_whole(warehouse):
    assert ("shelf", "site,slot") in collect_sorted_tuples(
        audit_tables(warehouse).select("table_name", "key_columns")
    )
    assert ("box_shelf", 1, 1) in collect_sorted_tuples(
        audit_relations(warehouse).select("fk_name", "null_rows", "orphan_rows")
    )


KEY_VALUES = st.sampled_from([1, 2, 3, None])
SHELF_LINES = st.tuples(
    st.dictionaries(st.sampled_from(SHELF.keys), KEY_VALUES, min_size=1),
    st.none() | st.text(max_size=3),
)
