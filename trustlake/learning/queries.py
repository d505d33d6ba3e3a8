"""Tune, train and evaluate record matching on a directory of raw exports."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlake import tables
from trustlake.exports import Exports
from trustlake.learning.labels import ATTRIBUTES, split_by_time
from trustlake.matching.persons import PAIR_ID_COLUMNS
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse

# Pairs labelled on or after this date are held out for testing.
HOLDOUT_START_DATE = date(2025, 10, 1)

log = logging.getLogger(__name__)


def labelled_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually labelled pair with the comparison features used for tuning and training."""
    feature_columns = [
        *[f"same_{attribute}" for attribute in ATTRIBUTES],
        "name_sim",
        "match_decision",
    ]
    return Exports(spark, data_dir).labelled.select(
        *PAIR_ID_COLUMNS, "is_match", "labelled_at", *feature_columns
    )
