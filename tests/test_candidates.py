"""Tiled comparison of candidate pairs with hot blocking keys must give the same results as pairwise comparison."""

import random

import numpy as np
import pytest
from tests.support import assert_same_rows, tuples
from trustlake import tables
from trustlake.matching import queries as matching
from trustlake.operators.groups import create_literal_df
from trustlake.sources.lakehouse import Lakehouse


def test_single_tombstone_deletes_record_from_audit_log_without_shuffle(
    cramped, tmp_path, capsys
):
    def create_pairs_df(*rows):
        return create_literal_df(
            cramped, rows, "crm_id string, case_id string, score int"
        )

    lake = Lakehouse(cramped, str(tmp_path))
    audit_log = tables.SCORED_PAIRS
    delete_condition = "score IS NULL"
    lake.overwrite(
        audit_log,
        create_pairs_df(("a", "x", 1), ("a", "y", 2), ("b", "a", 3), ("b", "y", 4)),
    )
    published_name = lake.publish(audit_log, "withdrawn_")
    lake.upsert(
        audit_log,
        "one",
        create_pairs_df(("a", None, None), ("a", "y", 5), ("a", "z", 6)),
        delete=delete_condition,
    )
    lake.upsert(
        audit_log,
        "two",
        create_pairs_df((None, "y", None), ("c", "y", 7)),
        delete=delete_condition,
    )

    assert_same_rows(
        tuples(lake.read(audit_log, before="two")),
        [("a", "y", 5), ("a", "z", 6), ("b", "a", 3), ("b", "y", 4)],
    )
    assert tuples(
        lake.read(audit_log, keys=create_pairs_df(("a", "x", 0), ("a", "z", 0)))
    ) == [("a", "z", 6)]
    for current_df in (lake.read(audit_log), cramped.table(published_name)):
        assert_same_rows(
            tuples(current_df), [("a", "z", 6), ("b", "a", 3), ("c", "y", 7)]
        )
        current_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
