"""Spend reports over a directory of raw exports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trustlake.exports import AS_OF, Exports
from trustlake.layers.gold import build_customer_dimension
from trustlake.session import run_concurrently
from trustlake.sources.scratch import materialize
