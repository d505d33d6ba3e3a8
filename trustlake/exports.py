"""Read a directory of raw exports, one Parquet table each, and build the tables derived from them."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trustlake.entities.anchors import resolve_entities
from trustlake.entities.golden import build_master_records
from trustlake.entities.graph import MatchGraph
from trustlake.entities.review import get_latest_verdicts
from trustlake.functions.dates import utc_midnight
from trustlake.layers.feeds import CONTACTS, CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from trustlake.layers.gold import aggregate_monthly_spend, to_spend_fact_rows
from trustlake.layers.silver import ids, build_silver
from trustlake.learning.labels import build_labelled_comparisons
from trustlake.matching.best import find_best_matches
from trustlake.matching.persons import CASE, CRM, PORTAL, build_person_table, record_key
from trustlake.sources.scratch import materialize

# Default as-of date for age calculations.
AS_OF = date(2026, 1, 1)

# Maps each feed name to its raw export table.
EXPORT_NAMES = {
    CUSTOMERS.name: "crm_customers",
    TRANSACTIONS.name: "crm_transactions",
    CONTACTS.name: "case_contacts",
}


def _string_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    **{
        EXPORT_NAMES[
            feed.name
        ]: f"{_string_columns_ddl(*feed.raw_columns, 'source_file')}, ingested_at timestamp"
        for feed in FEEDS
    },
    "landing_lines": "file_name string, line_no long, line string, landed_at timestamp",
    "portal_members": f"{_string_columns_ddl('member_id', 'member_name', 'birth_date', 'email', 'state')}, joined_at timestamp",
    "person_details": f"detail_id long, {_string_columns_ddl('source', 'source_id', 'phone', 'address')}, recorded_at timestamp",
    "nicknames": _string_columns_ddl("nickname", "given_name"),
    "labelled_pairs": f"label_id long, {_string_columns_ddl('crm_id', 'case_id')}, is_match boolean, labelled_at timestamp",
    "review_decisions": f"decision_id long, {_string_columns_ddl('crm_id', 'case_id', 'verdict')}, decided_at timestamp",
    "search_requests": "request_id long, term string, requested_at timestamp",
}


@dataclass(frozen=True)
class Exports:
    """Reader for the exports in ``folder``, optionally filtered to records that arrived in ``[start, end)``.

    DataFrames are built lazily on first access. Those reused by downstream steps are materialised once.
    """

    spark: SparkSession
    folder: str
    start: date | None = None
    end: date | None = None

    def between(self, start: date | None, end: date | None) -> Self:
        return replace(self, start=start, end=end)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw(self, feed: Feed) -> DataFrame:
        return self._arrived(self.table(EXPORT_NAMES[feed.name]), "ingested_at")

    def _arrived(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        df = (
            df.filter(col(timestamp_column) >= utc_midnight(self.start))
            if self.start
            else df
        )
        return (
            df.filter(col(timestamp_column) < utc_midnight(self.end))
            if self.end
            else df
        )

    @cached_property
    def customers(self) -> DataFrame:
        return build_silver(CUSTOMERS, self.raw(CUSTOMERS))

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Distinct silver customer ids, computed without cleaning the other columns."""
        return ids(CUSTOMERS, self.raw(CUSTOMERS)).distinct()

    @cached_property
    def transactions(self) -> DataFrame:
        return build_silver(TRANSACTIONS, self.raw(TRANSACTIONS), self.customer_ids)

    @cached_property
    def contacts(self) -> DataFrame:
        return build_silver(CONTACTS, self.raw(CONTACTS))

    @cached_property
    def fact(self) -> DataFrame:
        return aggregate_monthly_spend(self.transactions)

    @cached_property
    def spend(self) -> DataFrame:
        """Unaggregated spend fact rows, for reports that do their own aggregation."""
        return to_spend_fact_rows(self.transactions)

    def person_rows(self) -> DataFrame:
        """Return customers and contacts as unmaterialised person records, for jobs that read them only once."""
        return build_person_table({CRM: self.customers, CASE: self.contacts})

    def all_person_rows(self) -> DataFrame:
        """Like ``person_rows``, but include portal members and a ``record_key`` that is unique across sources."""
        members = self._arrived(self.table("portal_members"), "joined_at")
        records = build_person_table(
            {CRM: self.customers, CASE: self.contacts, PORTAL: members}
        )
        return records.select(record_key().alias("record_key"), "*")

    @cached_property
    def persons(self) -> DataFrame:
        return materialize(self.person_rows())

    @cached_property
    def resolved(self) -> DataFrame:
        """Customers and contacts with entity ids assigned by best match."""
        return resolve_entities(self.persons, find_best_matches(self.persons))

    @cached_property
    def master(self) -> DataFrame:
        return build_master_records(self.resolved)

    @cached_property
    def graph(self) -> MatchGraph:
        """The match graph over records from all three sources."""
        return MatchGraph(materialize(self.all_person_rows()))

    @cached_property
    def verdicts(self) -> DataFrame:
        return materialize(get_latest_verdicts(self.table("review_decisions")))

    @cached_property
    def labelled(self) -> DataFrame:
        """The hand-labelled pairs with their records and comparisons."""
        return materialize(
            build_labelled_comparisons(self.table("labelled_pairs"), self.persons)
        )
