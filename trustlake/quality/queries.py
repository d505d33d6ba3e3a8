"""Data quality reports over a directory of raw exports."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trustlake import tables
from trustlake.exports import EXPORT_NAMES, Exports
from trustlake.layers.feeds import CHANNELS, CONTACTS, CUSTOMERS, FEEDS, TRANSACTIONS
from trustlake.layers.gold import aggregate_monthly_spend
from trustlake.layers.silver import write_silver
from trustlake.operators.groups import union_all
from trustlake.operators.rules import Rule
from trustlake.quality import audits, checks
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver customers and transactions that fail each quality rule."""
    exports = Exports(spark, data_dir)
    silver = {CUSTOMERS: exports.customers, TRANSACTIONS: exports.transactions}
    return union_all(
        checks.compute_failure_rates(feed, silver[feed], rules)
        for feed, rules in checks.SILVER_RULES.items()
    )


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each silver record's rule failures, with the raw value and source file."""
    exports = Exports(spark, data_dir)
    return union_all(
        checks.get_failures_with_raw_values(
            feed, exports.raw(feed), exports.customer_ids, rules
        )
        for feed, rules in checks.SILVER_RULES.items()
    )


def rule_quarantine(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Sequence[Rule] = checks.INTAKE_RULES,
) -> DataFrame:
    """Quarantine incoming transactions that fail any of the ``rules``, and return the quarantined rows."""
    exports = Exports(spark, data_dir)
    lake = Lakehouse(spark, target)
    return checks.quarantine_transactions(
        lake, exports.raw(TRANSACTIONS), exports.customer_ids, rules
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated IDs and the columns in which their versions conflict."""
    exports = Exports(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            *[partial(audits.duplicate_ids, feed, exports.raw(feed)) for feed in FEEDS]
        )
    )


def vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings that normalize to each channel, currency and state, and flag disallowed channels."""
    exports = Exports(spark, data_dir)
    audit_specs = [
        (TRANSACTIONS, "channel", CHANNELS),
        (TRANSACTIONS, "currency"),
        (CUSTOMERS, "state"),
        (CONTACTS, "state"),
    ]
    return union_all(
        audits.audit_spellings(feed, exports.raw(feed), *args)
        for feed, *args in audit_specs
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's date formats by load month to detect ambiguous dates and new formats."""
    exports = Exports(spark, data_dir)
    date_columns = {CUSTOMERS: "dob", TRANSACTIONS: "txn_date", CONTACTS: "dob"}
    return union_all(
        audits.profile_date_formats(feed, exports.raw(feed), column)
        for feed, column in date_columns.items()
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing count, maximum length and approximate distinct count of each raw column."""
    exports = Exports(spark, data_dir)
    profiles = {
        EXPORT_NAMES[feed.name]: audits.profile_columns(
            exports.raw(feed), feed.raw_columns
        )
        for feed in FEEDS
    }
    return union_all(
        profile.select(lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer keys and placeholder birth dates or emails, which cause data skew and false matches."""
    exports = Exports(spark, data_dir)
    columns_by_feed = {
        TRANSACTIONS: ["customer_id"],
        CUSTOMERS: ["dob", "email"],
        CONTACTS: ["dob", "email"],
    }
    return union_all(
        audits.find_frequent_values(feed, exports.raw(feed), column)
        for feed in columns_by_feed
        for column in columns_by_feed[feed]
    )
