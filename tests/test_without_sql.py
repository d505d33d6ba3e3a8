"""Test queries that have no SQL reference against brute-force results, error bounds or held-out labels."""

import unicodedata
from collections import defaultdict

import pytest

from tests import by_hand
from tests.samples import at, generate_labelled_tables, write_exports
from tests.support import assert_same_rows, records, run_sql, tuples
from trustlake import tables
from trustlake.entities import sql as entities_sql
from trustlake.entities.queries import constrained_entities
from trustlake.learning.sql import LABELLED_COMPARISONS
from trustlake.limits import TILE_ROWS
from trustlake.matching import queries as matching
from trustlake.matching.sql import PERSONS, THREE_SOURCE_PERSONS, SCORED_PAIRS
from trustlake.quality import queries as quality


def pair_of(row: dict) -> tuple[str, str]:
    return row["crm_id"], row["case_id"]


@pytest.fixture(scope="module")
def scored(messy_dir):
    return run_sql(SCORED_PAIRS, messy_dir)


@pytest.fixture(scope="module")
def persons(messy_dir):
    rows = run_sql(PERSONS, messy_dir)
    return [
        {row["source_id"]: row for row in rows if row["source"] == source}
        for source in ("CRM", "CASE")
    ]


def test_jaro_winkler_pairs(spark, messy_dir, scored):
    expected = [
        (
            *pair_of(p),
            p["name_sim"],
            by_hand.jaro_winkler(p["crm_name"], p["case_name"]),
        )
        for p in scored
    ]
    assert_same_rows(tuples(matching.jaro_winkler_pairs(spark, messy_dir)), expected)


def test_accent_folded_matches(spark, messy_dir, scored, persons):
    def normalize_name(name):
        chars = [
            " " if c.isspace() or c == "-" else c
            for c in unicodedata.normalize("NFKD", name or "")
        ]
        return name and " ".join(
            sorted("".join(c for c in chars if c.isalpha() or c == " ").upper().split())
        )

    baseline_matches = {
        pair_of(pair) for pair in scored if pair["match_decision"].startswith("MATCH")
    }
    expected = []
    for crm_id, customer in persons[0].items():
        for case_id, contact in persons[1].items():
            names = normalize_name(customer["raw_name"]), normalize_name(
                contact["raw_name"]
            )
            same_email, same_dob = (
                customer[key] and customer[key] == contact[key]
                for key in ("email", "dob")
            )
            if same_email or (same_dob and by_hand.meets_threshold(*names, 0.7)):
                expected.append(
                    (
                        crm_id,
                        case_id,
                        *names,
                        by_hand.similarity(*names),
                        (crm_id, case_id) not in baseline_matches,
                    )
                )
    assert_same_rows(tuples(matching.accent_folded_matches(spark, messy_dir)), expected)


@pytest.mark.parametrize(
    "tile_rows", [500, 6], ids=["all links at once", "band by band"]
)
def test_constrained_entities(spark, messy_dir, tile_rows):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.setting, tile_rows)
    keys = {row["record_key"] for row in run_sql(THREE_SOURCE_PERSONS, messy_dir)}
    verdicts = defaultdict(list)
    for row in sorted(run_sql(entities_sql.LATEST_VERDICTS, messy_dir), key=pair_of):
        if keys.issuperset(pair := (f"CRM:{row['crm_id']}", f"CASE:{row['case_id']}")):
            verdicts[row["verdict"]].append(pair)
    ordered_links_sql = f"FROM ({entities_sql.PERSON_LINKS}) ORDER BY name_sim DESC NULLS LAST, left_key, right_key"
    edges = verdicts["merge"] + [
        (link["left_key"], link["right_key"])
        for link in run_sql(ordered_links_sql, messy_dir)
    ]

    clusters = by_hand.groups(keys, edges, verdicts["separate"])
    assert clusters != by_hand.groups(keys, edges)
    expected = [
        (key, f"E-{min(cluster)}", len(cluster)) for key, cluster in clusters.items()
    ]
    assert_same_rows(tuples(constrained_entities(session, messy_dir)), expected)


@pytest.fixture(scope="module")
def labelled_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("labelled"), **generate_labelled_tables()
    )


@pytest.fixture(scope="module")
def held_out(labelled_dir):
    return run_sql(
        f"FROM ({LABELLED_COMPARISONS}) WHERE labelled_at >= '2025-10-01'", labelled_dir
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile(spark, messy_dir):
    profiles = tuples(quality.approx_column_profile(spark, messy_dir))
    assert len(profiles) == 19
    for table, column, row_count, missing_count, max_length, distinct_count in profiles:
        values = [
            row[column] for row in run_sql(f"SELECT {column} FROM {table}", messy_dir)
        ]
        distinct_values = {value for value in values if value is not None}
        assert (row_count, max_length) == (len(values), max(map(len, distinct_values)))
        assert missing_count == sum(not (value or "").strip(" ") for value in values)
        assert is_close(distinct_count, len(distinct_values))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    accounts = (
        [" hot"] * 9000
        + ["warm"] * 80
        + ["mild"] * 35
        + [None, ""] * 500
        + [f"c{n}" for n in range(30_000)]
    )
    rows = [("T", account, None, None, None, None, "file", 0) for account in accounts]
    actual = tuples(
        quality.approx_frequent_values(
            spark, write_exports(tmp_path, crm_transactions=rows)
        )
    )
    assert {value: count for _, value, count in actual} == pytest.approx(
        {"HOT": 9000, "WARM": 80}, abs=39
    )
