"""Size thresholds at which operators switch execution strategy, read from the Spark session configuration.

Limits only affect how work is distributed across tasks. They never change results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return the value configured in the Spark session of ``rows``, or the default if unset."""
        return int(rows.sparkSession.conf.get(self.setting, str(self.default)))


# Blocks with more rows per side than this are split into tiles of at least this size.
TILE_ROWS = Limit("spark.trustlake.tileRows", 500)

# Maximum total pairs across oversized blocks for which direct comparison is cheaper than pruning.
DIRECT_PAIRS = Limit("spark.trustlake.directPairs", 5_000_000)

# Maximum rows of one key or one graph assigned to a single task.
TASK_ROWS = Limit("spark.trustlake.taskRows", 100_000)

# Maximum measured size of a key set that is broadcast to filter or flag a large table without a shuffle.
BROADCAST_BYTES = Limit("spark.trustlake.broadcastKeyBytes", 64 * 1024 * 1024)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate from the source files, without running a job. The value is huge if unknown."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, growth: int = 1) -> bool:
    """Whether the rows pass the check against ``spark.sql.autoBroadcastJoinThreshold`` that Spark itself makes.

    Spark doesn't see that exploding multiplies rows, so the caller states that ``growth``.
    """
    return (
        estimated_bytes(rows) * growth
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
