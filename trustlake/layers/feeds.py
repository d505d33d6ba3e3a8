"""Schemas and cleaning rules for the source feeds. To add a feed, declare it here."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col

from trustlake.functions.dates import ISO_FORMAT, parse_date, parse_instant
from trustlake.functions.money import parse_amount
from trustlake.functions.reuse import built_once
from trustlake.functions.text import (
    EMAIL_PATTERN,
    capitalised,
    lower_code,
    trimmed,
    upper_code,
)
from trustlake.operators.rules import Rule
from trustlake.sources.lakehouse import Table

# Each row's source file and ingestion time, placed after the data columns in raw and silver tables.
LINEAGE_COLUMNS = ("source_file", "ingested_at")

# Allowed payment channels.
CHANNELS = ("online", "branch", "mobile")

VALID_EMAIL = Rule("is_valid_email", rf"email RLIKE r'\A{EMAIL_PATTERN}\z'", "email")
VALID_DOB = Rule("has_valid_dob", "dob IS NOT NULL", "dob")
HAS_ID = Rule("has_id", "txn_id IS NOT NULL", "txn_id")
KNOWN_CUSTOMER = Rule("has_known_customer", "has_known_customer", "customer_id")
VALID_DATE = Rule("has_valid_date", "txn_date IS NOT NULL", "txn_date")
VALID_AMOUNT = Rule("is_valid_amount", "amount > 0", "amount")
ALLOWED_CHANNEL = Rule("has_allowed_channel", f"channel IN {CHANNELS}", "channel")


@dataclass(frozen=True)
class Field:
    """A silver column and its cleaning function. ``sent_as`` is the source column name, if it differs."""

    name: str
    clean: Callable[[Column], Column]
    sent_as: str | None = None

    @property
    def raw(self) -> str:
        return self.sent_as or self.name

    @property
    @built_once
    def cleaned(self) -> Column:
        return self.clean(col(self.raw)).alias(self.name)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references another feed's key, and its referential integrity flag."""

    key: str
    flag: str


@dataclass(frozen=True)
class Feed:
    """A source feed definition. The first field is the primary key, and ``recency`` orders each key's versions.

    ``line_end`` is the line separator for all of the feed's files. If unset, batch builds detect it per file.
    It is required when streaming CRLF files, otherwise a CRLF inside a quoted value is read as a line feed.
    """

    name: str
    fields: tuple[Field, ...]
    recency: tuple[str, ...] = ("ingested_at",)
    flags: tuple[Rule, ...] = ()
    parent: ForeignKey | None = None
    line_end: str | None = None

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def cleaning(self, name: str, clean_fn: Callable[[Column], Column]) -> Self:
        """Return a copy of the feed with one field's cleaning function replaced."""
        updated_field = replace(self[name], clean=clean_fn)
        return replace(
            self,
            fields=tuple(
                updated_field if field.name == name else field for field in self.fields
            ),
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def content(self) -> list[str]:
        return [field.name for field in self.fields[1:]]

    @property
    def version_order(self) -> list[str]:
        """The recency columns, then all other non-key columns as tie-breakers for deterministic deduplication."""
        return list(dict.fromkeys([*self.recency, *self.content, *LINEAGE_COLUMNS]))

    @property
    def raw_table(self) -> Table:
        return Table("bronze", f"{self.name}_raw")

    @property
    def silver_table(self) -> Table:
        """The silver table, partitioned by any foreign key flag so that rechecking orphans skips the other rows."""
        return Table(
            "silver",
            self.name,
            (self.key,),
            partition=self.parent and self.parent.flag,
            sorted_by=self.key,
        )

    @property
    def keyless_table(self) -> Table:
        return Table("quality", f"keyless_{self.name}")


CUSTOMERS = Feed(
    "customers",
    (
        Field("customer_id", upper_code),
        Field("first_name", capitalised),
        Field("last_name", capitalised),
        Field("dob", parse_date),
        Field("email", lower_code),
        Field("state", upper_code),
        Field("created_at", parse_instant),
    ),
    recency=("created_at", "ingested_at"),
    flags=(VALID_EMAIL, VALID_DOB),
)

TRANSACTIONS = Feed(
    "transactions",
    (
        Field("txn_id", upper_code),
        Field("customer_id", upper_code),
        Field("txn_date", parse_date),
        Field("amount", parse_amount),
        Field("currency", upper_code),
        Field("channel", lower_code),
    ),
    flags=(KNOWN_CUSTOMER, VALID_AMOUNT),
    parent=ForeignKey(CUSTOMERS.key, KNOWN_CUSTOMER.name),
)

CONTACTS = Feed(
    "contacts",
    (
        Field("contact_id", upper_code),
        Field("full_name", trimmed),
        Field(
            "dob", partial(parse_date, formats=[ISO_FORMAT]), sent_as="date_of_birth"
        ),
        Field("email", lower_code),
        Field("suburb", capitalised),
        Field("state", upper_code),
    ),
)

FEEDS = (CUSTOMERS, TRANSACTIONS, CONTACTS)
