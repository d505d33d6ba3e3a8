"""Person search over a directory of raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlake import tables
from trustlake.exports import Exports
from trustlake.operators.groups import union_all
from trustlake.search.suggestions import suggest_entities
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize


def entity_search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three entities for each name in the search log, tolerating typos and ignoring word order."""
    exports = Exports(spark, data_dir)
    return suggest_entities(
        materialize(exports.resolved), exports.table("search_requests")
    )
