"""End-to-end tests from CSV files to reports, using a small synthetic dataset with hand-computed results."""

import csv
import gzip
import os
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.samples import at
from tests.support import tuples
from trustlake import cli, tables
from trustlake.layers import gold
from trustlake.layers.feeds import CUSTOMERS, TRANSACTIONS
from trustlake.sources.lakehouse import Lakehouse

FILES = {
    "customers.csv": """customer_id,first_name,last_name,dob,email,state,created_at
K1,Marta,Varga,1984-03-09,Marta@Post.example,vic,2024-01-05 09:00:00
k1 , marta,VARGA,1984-03-09,marta@post.example,nsw,2024-02-05 09:00:00
K2,Kenji,Okabe,20/11/1999,kenji at post,QLD,2024-01-06 09:00:00
K3,Ilse,O'Dea,31/02/1960,,TAS,
K4,Lionel,Pfister,1958-07-01,lionel@post.example,SA,2024-01-07
,No,Id,,,,
""",
    "transactions_april.csv": """txn_id,customer_id,txn_date,amount,currency,channel
P1,K1,2024-04-02,100.10,aud,Online
P1,K1,2024-04-02,100.10,aud,Online
P2,k1,30/04/2024,0.20,AUD,online
P3,K9,2024-04-03,-5,AUD,branch
""",
    "transactions_may.csv": """txn_id,customer_id,txn_date,amount,currency,channel
P4,K2,2024-05-01,40,AUD,MOBILE
P5,K2,2024-05-02,"1,200.00",AUD,mobile
P6,K3,May,7,AUD,branch
""",
    "contacts.csv": """contact_id,full_name,date_of_birth,email,suburb,state
W1,M. Varga,,MARTA@post.example,st kilda,vic
W2,"Okabe, Kenzi",1999-11-20,,,qld
W3,Lionel Pfistor,1990-01-01,,,sa
W4,Elsa Oddy,,,,
K3,Una Solo,,una@post.example,,wa
""",
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lakehouse:
    landing = tmp_path_factory.mktemp("landing")
    target = str(tmp_path_factory.mktemp("target"))
    for name, content in FILES.items():
        (landing / name).write_text(content)
    cli.main(
        [
            "rebuild",
            str(landing),
            target,
            "--as-of",
            "2026-01-01",
            "--catalog-prefix",
            "shop_",
        ]
    )
    return Lakehouse(spark, target)


def test_silver_keeps_latest_version_and_flags_invalid_values(built):
    customers = built.read(CUSTOMERS.silver_table).drop(
        "created_at", "ingested_at", "source_file"
    )
    assert sorted(tuples(customers)) == [
        (
            "K1",
            "Marta",
            "Varga",
            date(1984, 3, 9),
            "marta@post.example",
            "NSW",
            True,
            True,
        ),
        (
            "K2",
            "Kenji",
            "Okabe",
            date(1999, 11, 20),
            "kenji at post",
            "QLD",
            False,
            True,
        ),
        ("K3", "Ilse", "O'dea", None, None, "TAS", False, False),
        (
            "K4",
            "Lionel",
            "Pfister",
            date(1958, 7, 1),
            "lionel@post.example",
            "SA",
            True,
            True,
        ),
    ]
    assert tuples(
        built.read(CUSTOMERS.keyless_table).select("first_name", "source_file")
    ) == [("No", "customers.csv")]


def test_gold_tables_can_be_joined_in_sql(spark, built):
    report = spark.sql("""
        SELECT customer_name, age_band, email, txn_month, channel, txn_count, total_spend
        FROM shop_gold.fct_monthly_spend JOIN shop_gold.dim_customer USING (customer_id)
    """)
    assert sorted(tuples(report)) == [
        (
            "Kenji Okabe",
            "Under 30",
            None,
            date(2024, 5, 1),
            "mobile",
            1,
            Decimal("40.00"),
        ),
        (
            "Marta Varga",
            "30–49",
            "marta@post.example",
            date(2024, 4, 1),
            "online",
            2,
            Decimal("100.30"),
        ),
    ]


def test_rejected_transactions_remain_in_silver(built):
    rejected = gold.filter_rejected_transactions(
        built.read(TRANSACTIONS.silver_table)
    ).select("txn_id", "reasons")
    assert dict(tuples(rejected)) == {
        "P3": ["unknown customer", "invalid amount"],
        "P5": ["invalid amount"],
        "P6": ["missing date"],
    }


def test_audit_log_lists_all_decisions_in_sorted_order(spark, built, tmp_path):
    cli.main(["audit", built.root, "--output", str(tmp_path / "log")])
    audit_log = spark.read.parquet(str(tmp_path / "log"))
    assert tuples(
        audit_log.select("case_id", "crm_id", "name_sim", "match_decision")
    ) == [
        ("W1", "K1", 0.636, "MATCH: exact email"),
        ("W2", "K2", 0.909, "MATCH: dob + fuzzy name"),
        ("W3", "K4", 0.929, "REVIEW: name only"),
        ("W4", "K3", 0.556, "NO MATCH"),
    ]


def test_records_merge_only_on_matches_not_id_collisions(built):
    master = built.read(tables.ENTITY_MASTER).select(
        "entity_id", "display_name", "states", "source_records.id"
    )
    assert sorted(tuples(master)) == [
        ("E-K1", "Marta Varga", ["NSW", "VIC"], ["W1", "K1"]),
        ("E-K2", "Kenji Okabe", ["QLD"], ["W2", "K2"]),
        ("E-K3", "Ilse O'dea", ["TAS"], ["K3"]),
        ("E-K4", "Lionel Pfister", ["SA"], ["K4"]),
        ("E-W3", "Lionel Pfistor", ["SA"], ["W3"]),
        ("E-W4", "Elsa Oddy", [], ["W4"]),
        ("E-case-K3", "Una Solo", ["WA"], ["K3"]),
    ]


def test_cli_search_prints_matching_entity(built, capsys):
    cli.main(["search", built.root, "okabe"])
    assert "Kenji Okabe" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [["no_such_query", "exports"]])
def test_cli_rejects_invalid_query(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", *arguments])
    assert arguments[0] in capsys.readouterr().err
