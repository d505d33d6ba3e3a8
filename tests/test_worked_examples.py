"""Test each rule on a few rows with hand-computed results. All people and payments are synthetic."""

from datetime import date

import pytest

from tests.samples import at, write_exports
from tests.support import assert_same_rows, evaluate, started_together, tuples
from trustlake import tables
from trustlake.entities import queries as entities
from trustlake.entities.golden import SurvivorshipRule
from trustlake.functions.similarity import name_similarity
from trustlake.matching import queries as matching
from trustlake.quality import queries as quality
from trustlake.search import queries as search
from trustlake.sources.lakehouse import Lakehouse

LOAD_METADATA = ("first.csv", at("2024-01-02"))
JANUARY = date(2024, 1, 1)

ACCOUNTS = [
    ("K1", "Marta", "Varga", "1984-03-09", "desk@shop.example", "VIC"),
    ("K2", "Kenji", "Okabe", "1999-11-20", "desk@shop.example", "QLD"),
    ("K3", "Martha", "Varga", "1984-03-09", None, "VIC"),
    ("K4", "Ken", "Okabe", None, "desk@shop.example", "QLD"),
    ("K5", "Marta", "Varga", "1955-05-05", "desk@shop.example", "VIC"),
    ("K6", "Ilona", "Varga", "1984-03-09", None, "VIC"),
]

PAYMENTS = [
    ("P1", "K1", "2024-01-05", "100", "2024-01-06"),
    ("p1", "k1", "05/01/2024", "100.00", "2024-03-01"),
    ("P2", "K2", "2024-01-07", "20", "2024-01-08"),
    ("P2", "K2", "2024-01-07", "25", "2024-02-20"),
    ("P3", "K5", "2024-01-31", "7", "2024-02-07"),
    ("P4", "K1", "2024-01-09", "-80", "2024-01-10"),
    ("P5", "K9", "2024-01-09", "30", "2024-01-10"),
    (" ", "K1", "2024-01-09", "1", "2024-01-10"),
]


def check_quarantine_rows_and_rule_counts(lake, data_dir):
    quarantined = quality.rule_quarantine(lake.spark, data_dir, lake.root)
    passed = lake.read(tables.PASSED_TRANSACTIONS)
    assert_same_rows(tuples(quarantined.select("amount")), zip(["-80", "30", "1"]))
    assert_same_rows(
        tuples(passed.select("txn_id")), zip(["P1", "p1", "P2", "P2", "P3"])
    )
    failures = (
        lake.read(tables.RULE_FAILURES).filter("failed > 0").select("rule", "failed")
    )
    assert dict(tuples(failures)) == {
        "has_id": 1,
        "has_known_customer": 1,
        "is_valid_amount": 1,
    }


def check_skipped_and_custom_blocking_keys(lake, data_dir):
    capped_pairs = matching.candidate_pairs_capped(
        lake.spark, data_dir, lake.root, most_pairs=3
    )
    assert_same_rows(
        tuples(capped_pairs.select("crm_id")), zip(["K1", "K3", "K5", "K6"])
    )
    assert tuples(lake.read(tables.SKIPPED_KEYS)) == [("sound", "V620", 4, 1, 4)]
    compound_key_pairs = matching.scored_pairs_compound(
        lake.spark, data_dir, [("sound", "sound")]
    )
    assert_same_rows(
        tuples(compound_key_pairs.select("crm_id")), zip(["K1", "K3", "K5"])
    )


def check_custom_survivorship_rules(lake, data_dir):
    rules = [
        SurvivorshipRule("state", "state", origin="state_from"),
        SurvivorshipRule("usual_state", "state", by_vote=True),
    ]
    golden_records = entities.golden_record_by_priority(
        lake.spark, data_dir, priority=["CASE"], survivors=rules
    )
    expected = [("SA", "CASE:W1", "VIC", 6), ("VIC", "CRM:K6", "VIC", 1)]
    assert_same_rows(tuples(golden_records.drop("entity_id", "record_keys")), expected)


@pytest.fixture(scope="module")
def outcomes_by_hand(request, spark, tmp_path_factory):
    data_dir = write_exports(
        tmp_path_factory.mktemp("shop"),
        crm_customers=[(*account, None, *LOAD_METADATA) for account in ACCOUNTS],
        crm_transactions=[
            (*fields, "AUD", "online", f"{load_date}.csv", at(load_date))
            for *fields, load_date in PAYMENTS
        ],
        case_contacts=[
            ("W1", "Varga, Marta", "1984-03-09", None, None, "SA", *LOAD_METADATA)
        ],
    )
    with started_together(
        request, lambda check: check(Lakehouse(spark), data_dir)
    ) as outcomes:
        yield outcomes


def test_name_similarity_near_threshold(spark):
    # Four edits in fifteen characters, three in ten, and four in twelve.
    expected = {
        ("NICHOLAS PARKES", "NICO PARKES"): 0.733,
        ("ANNE BROOK", "A BROOK"): 0.7,
    }
    expected["EDWARD MOORE", "ED MOORE"] = 0.667
    assert evaluate(spark, name_similarity, list(expected)) == expected


def write_landing_files(landing_dir, **files: str) -> str:
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / f"{name}.csv").write_text(content)
    return str(landing_dir)
