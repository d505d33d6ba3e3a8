"""Build the silver and gold tables from a directory of raw exports and write them under ``target``."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trustlake import tables
from trustlake.exports import AS_OF, Exports
from trustlake.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT, parse_date
from trustlake.layers import gold
from trustlake.layers.feeds import CONTACTS, CUSTOMERS, TRANSACTIONS
from trustlake.layers.silver import write_silver
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize

# All date formats observed in the transaction feed.
WIDE_DATE_FORMATS = (ISO_FORMAT, DAY_FIRST_FORMAT, "yyyy/MM/dd", "yyyyMMdd")


def silver_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest cleaned record for each customer, with email and date of birth quality flags."""
    return write_silver(
        Lakehouse(spark, target), CUSTOMERS, Exports(spark, data_dir).raw(CUSTOMERS)
    )


def silver_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """The latest cleaned version of each transaction, flagged for an unknown customer or an invalid amount."""
    lake = Lakehouse(spark, target)
    exports = Exports(spark, data_dir)
    customers = write_silver(lake, CUSTOMERS, exports.raw(CUSTOMERS))
    return write_silver(lake, TRANSACTIONS, exports.raw(TRANSACTIONS), customers)


def silver_contacts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest cleaned record for each contact in the case system."""
    return write_silver(
        Lakehouse(spark, target), CONTACTS, Exports(spark, data_dir).raw(CONTACTS)
    )


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the customer dimension with each customer's display name, age band, state and valid email."""
    dimension = gold.build_customer_dimension(Exports(spark, data_dir).customers, as_of)
    return Lakehouse(spark, target).overwrite(tables.DIM_CUSTOMER, dimension)


def dim_customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity period for each version."""
    history = gold.build_customer_history(Exports(spark, data_dir).raw(CUSTOMERS))
    return Lakehouse(spark, target).overwrite(tables.DIM_CUSTOMER_HISTORY, history)


def fct_monthly_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of validated spend per customer, month and channel."""
    return Lakehouse(spark, target).overwrite(
        tables.MONTHLY_SPEND, Exports(spark, data_dir).fact
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions excluded from the spend fact table, with all rejection reasons."""
    return gold.filter_rejected_transactions(Exports(spark, data_dir).transactions)


def bronze_replay_diff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    formats: Sequence[str] = WIDE_DATE_FORMATS,
) -> DataFrame:
    """Return the spend measures that would change if transaction dates were trimmed and parsed with ``formats``.

    Silver and gold are rebuilt under ``target`` from the raw rows alone. The raw data is not modified.
    """
    lake = Lakehouse(spark, target)
    exports = Exports(spark, data_dir)
    lenient_feed = TRANSACTIONS.cleaning(
        "txn_date", partial(parse_date, formats=formats, trim=True)
    )

    def replay() -> DataFrame:
        transactions = write_silver(
            lake, lenient_feed, exports.raw(TRANSACTIONS), exports.customer_ids
        )
        return lake.overwrite(
            tables.MONTHLY_SPEND, gold.aggregate_monthly_spend(transactions)
        )

    return gold.diff_spend(
        *run_concurrently(spark, lambda: materialize(exports.fact), replay)
    )
