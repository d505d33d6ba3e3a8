"""Parquet tables under one root folder, one sub-folder per layer.

Plain Parquet has no ``MERGE``, so a table is either fully overwritten or updated in named batches, each of which
writes only its changes. Writes are idempotent per table and batch name, so a job that failed part-way can simply be
rerun: it reads each table as it was ``before`` the batch and writes what is still missing. Concurrent writes to a
table are not supported.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from trustlake.limits import BROADCAST_BYTES, estimated_bytes, fits_broadcast
from trustlake.operators.groups import union_all
from trustlake.operators.joins import build_key_filter, estimate_broadcast_bytes
from trustlake.operators.sieve import build_key_bloom_filter, repeat_sieve
from trustlake.session import small_splits
from trustlake.sources.filesystem import write_text
from trustlake.sources.folders import SNAPSHOT_SUFFIX, Folder, TableFolders
from trustlake.sources.scratch import new_scratch_path

# Compact a table only when its batches reach this fraction of its size, or are too many to list quickly.
_SNAPSHOT_RATIO = 0.25
_MAX_BATCHES = 1024

# A row group is the smallest unit that a task can read.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}

# A tile may expand to a million rows, and a reader holds all the tiles of a row group in memory.
_TILE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


@dataclass(frozen=True)
class Table:
    """A table definition. Batches are merged on ``key``, or appended if there is no key.

    Data is partitioned by ``partition``, and each file is sorted by ``sorted_by``. A merge reads only the
    partitions and the key range that the incoming rows affect.

    A pair table (``of_pairs``) is too large to shuffle, so its rows are not replaced individually. A tombstone has
    one key column set and deletes all earlier pairs with that member. A batch writes a tombstone for one member of
    each pair it replaces. An overwrite may pack many pairs into one row, in a ``tile`` column. Readers then get the
    rows expanded by ``unfolded``, a SQL template over ``{folded}``.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    sorted_by: str | None = None
    of_pairs: bool = False
    unfolded: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def is_folded(self, rows: DataFrame) -> bool:
        return bool(self.unfolded) and "tile" in rows.columns


@dataclass(frozen=True)
class MergeResult:
    """The ``changes`` of a merge: each new row, with its previous version in ``stored`` and a ``_deleted`` flag."""

    changes: DataFrame

    @property
    def added(self) -> DataFrame:
        return self.changes.filter("NOT _deleted").drop("stored", "_deleted")

    @property
    def replaced(self) -> DataFrame:
        return self.changes.filter("stored IS NOT NULL").selectExpr("stored.*")


class Lakehouse:
    """Reads and writes the tables under ``root``. Without a root, tables last only as long as the application."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, snapshot_every: int = 32
    ):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self.snapshot_every = snapshot_every
        self._tables: dict[Table, TableFolders] = {}

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def progress_folder(self, job_name: str) -> str:
        """Return a stream's checkpoint location, kept with the tables because neither is valid without the other."""
        return f"{self.root}/progress/{job_name}"

    def generation(self, table: Table) -> int:
        """Return the version number of the last overwrite, or 0 if the table was never overwritten."""
        return next(
            (
                folder.number
                for folder in self._folders(table).since_overwrite()
                if not folder.suffix
            ),
            0,
        )

    def exists(self, table: Table, before: str | None = None) -> bool:
        return any(self._folders(table).current(before))

    def read(
        self, table: Table, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as it is now or as it was ``before`` a recent batch, optionally filtered to ``keys``."""
        base, batches = self._folders(table).current(before)
        query, scans = self._current_rows(table, base, batches)
        if keys is not None:
            predicate = (
                lit(True)
                if all(map(fits_broadcast, scans.values()))
                else _build_pruning_predicate(keys, table)
            )
            filter_by_keys = build_key_filter(keys, table.key)
            if table.of_pairs:
                return filter_by_keys(self.read(table, before))
            scans = {
                name: filter_by_keys(df.filter(predicate)) for name, df in scans.items()
            }
        return self.spark.sql(query, **scans) if batches else scans["base"]

    def read_beside_original(self, table: Table) -> DataFrame:
        """Read the current rows, each with its version from the last overwrite, if any, in a ``stored`` column.

        For a large table, only the keys that were written more than once are shuffled.
        """
        if table.of_pairs or not table.key or not self.generation(table):
            raise ValueError(f"{table} has no overwrite whose rows are replaced by key")
        folders = self._folders(table)
        overwrite_folder, *later_folders = folders.since_overwrite()
        original_df = folders.scan(overwrite_folder)
        if not later_folders or fits_broadcast(original_df):
            return _beside(table, self.read(table), original_df)
        changes_df = folders.scan(
            *[folder for folder in later_folders if folder.batch], _deleted="boolean"
        )
        with small_splits(self.spark):
            split_duplicates = repeat_sieve(
                union_all(df.select(*table.key) for df in (original_df, changes_df))
            )
        (unchanged_df, candidates_df), (new_df, _) = split_duplicates(
            original_df
        ), split_duplicates(changes_df)
        query, scans = self._current_rows(table, *folders.current())
        updated_df = self.spark.sql(
            query, **{name: split_duplicates(df)[1] for name, df in scans.items()}
        )
        return (
            _beside(table, updated_df, candidates_df)
            .unionByName(unchanged_df.selectExpr("*", "struct(*) AS stored"))
            .unionByName(
                new_df.filter("NOT _deleted").drop("_deleted"), allowMissingColumns=True
            )
        )

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Atomically replace the table, including its batches, and return the stored rows."""
        return self._scan_whole(table, self._write_whole(table, rows))

    def append(self, table: Table, batch_name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table without a key, unless the batch is already committed. Return the stored batch."""
        return self.upsert(table, batch_name, rows)

    def upsert(
        self, table: Table, batch_name: str, rows: DataFrame, delete: str = "false"
    ) -> DataFrame:
        """Like ``append``, but each row replaces the row with the same key, or deletes it if ``delete`` is true.

        Unlike ``merge``, this does not compare against the stored rows.
        """
        return self._folders(table).scan(
            self._write_batch(table, batch_name, rows, delete)
        )

    def merge(
        self,
        table: Table,
        batch_name: str,
        rows: DataFrame,
        *,
        when: str = "true",
        update: Mapping[str, str] | None = None,
        delete: str = "false",
        keys: DataFrame | None = None,
    ) -> MergeResult:
        """Merge one row per key into the table, unless the batch is already committed.

        Unmatched rows are inserted. A row that matches a ``stored`` row replaces it if ``when`` is true, with the
        columns in ``update`` computed from both, or deletes it if ``delete`` is then true. All three use SQL
        expressions. Pass ``keys`` if the keys can be computed more cheaply than by evaluating ``rows``.
        """
        if table.of_pairs:
            raise ValueError(
                f"{table} holds pairs, which are renewed member by member with upsert"
            )
        schema = rows.schema
        if self.exists(table, before=batch_name):
            rows = self._beside_stored(
                table,
                batch_name,
                rows,
                (rows if keys is None else keys).select(*table.key),
            )
            updated_columns = {
                name: expr(f"if(stored IS NULL, {name}, {expression})").cast(
                    schema[name].dataType.simpleString()
                )
                for name, expression in (update or {}).items()
            }
            rows = rows.filter(f"stored IS NULL OR ({when})").withColumns(
                updated_columns
            )
        batch_folder = self._write_batch(table, batch_name, rows, delete)
        return MergeResult(
            self._folders(table).scan(batch_folder, stored=schema, _deleted="boolean")
        )

    def publish(self, table: Table, schema_prefix: str = "") -> str:
        """Publish the table as the SQL view ``<layer>.<name>`` and return the view name.

        A marker file is saved with the table, so any job that writes to it later also refreshes the view.
        """
        write_text(self.spark, f"{self.path(table)}/_published_{schema_prefix}", "")
        return self._define_view(table, schema_prefix)

    def superseded(self, table: Table) -> list[str]:
        """List the folders that readers no longer need. A run deletes only its own; the table owner deletes the rest."""
        return [folder.path for folder in self._folders(table).superseded()]

    def _folders(self, table: Table) -> TableFolders:
        return self._tables.setdefault(
            table, TableFolders(self.spark, self.path(table))
        )

    def _scan_whole(self, table: Table, folder: Folder) -> DataFrame:
        folders = self._folders(table)
        df = folders.scan(folder)
        return (
            self.spark.sql(table.unfolded, folded=folders.scan_by_file(folder))
            if table.is_folded(df)
            else df
        )

    def _whole_relation(self, table: Table, folder: Folder) -> str:
        """Return the SQL equivalent of ``_scan_whole``."""
        df = self._folders(table).scan(folder)
        relation = _folder_relation_sql(df, folder.path)
        return (
            f"({table.unfolded.format(folded=relation)})"
            if table.is_folded(df)
            else relation
        )

    def _beside_stored(
        self, table: Table, batch_name: str, rows: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Left join each row to its ``stored`` version. For a large batch, only candidate matches are shuffled."""
        if fits_broadcast(keys) or estimate_broadcast_bytes(keys) <= BROADCAST_BYTES.of(
            keys
        ):
            return _beside(table, rows, self.read(table, before=batch_name, keys=keys))
        query, scans = self._current_rows(
            table, *self._folders(table).current(batch_name)
        )
        predicate = _build_pruning_predicate(keys, table)
        stored_keys = union_all(
            df.filter(predicate).select(*table.key) for df in scans.values()
        )
        with small_splits(keys.sparkSession):
            # The union with an empty DataFrame widens the key types to fit both sides.
            _, candidate_keys = build_key_bloom_filter(
                keys.union(stored_keys.limit(0))
            )(stored_keys)
            split_duplicates = repeat_sieve(keys.union(candidate_keys))
        new_df, candidates_df = split_duplicates(rows)
        stored = self.spark.sql(
            query,
            **{
                name: split_duplicates(df.filter(predicate))[1]
                for name, df in scans.items()
            },
        )
        return _beside(table, candidates_df, stored).unionByName(
            new_df, allowMissingColumns=True
        )

    def _write_whole(self, table: Table, rows: DataFrame, suffix: str = "") -> Folder:
        sort_columns = [name for name in (table.partition, table.sorted_by) if name]
        rows = (
            rows.hint("rebalance", table.partition)
            if table.partition in table.key
            else rows
        )
        folder = self._folders(table).create(suffix, rows.schema)
        self._write(
            table,
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows,
            folder,
            table.partition,
        )
        self._folders(table).remove_own_superseded()
        return folder

    def _write_batch(
        self, table: Table, batch_name: str, rows: DataFrame, delete: str
    ) -> Folder:
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"a batch name is made of letters, digits, '.', '_' and '-', unlike {batch_name!r}"
            )
        folders = self._folders(table)
        if committed := [
            folder for folder in folders.since_overwrite() if folder.batch == batch_name
        ]:
            self._refresh_views(table)
            return committed[0]
        folder = folders.create(f"-{batch_name}", rows.drop("stored").schema)
        self._write(
            table,
            rows.selectExpr("*", f"{folder.number} AS _batch", f"{delete} AS _deleted"),
            folder,
        )
        base, batches = folders.current()
        if table.key and len(batches) % self.snapshot_every == 0:
            batch_bytes = estimated_bytes(folders.scan(*batches))
            base_bytes = estimated_bytes(folders.scan(base)) if base else 0
            if (
                batch_bytes >= _SNAPSHOT_RATIO * base_bytes
                or len(batches) >= _MAX_BATCHES
            ):
                self._write_whole(table, self.read(table), SNAPSHOT_SUFFIX)
        return folder

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        folder: Folder,
        partition: str | None = None,
    ) -> None:
        with small_splits(rows.sparkSession):
            writer = rows.write.options(
                **(
                    _TILE_ROW_GROUP_OPTIONS
                    if table.is_folded(rows)
                    else _ROW_GROUP_OPTIONS
                )
            )
            writer.parquet(
                folder.path, mode="append", partitionBy=partition, compression="zstd"
            )
        self._refresh_views(table)

    def _refresh_views(self, table: Table) -> None:
        for marker in self._folders(table).matching("_published_*"):
            self._define_view(table, marker.rpartition("/_published_")[2])

    def _define_view(self, table: Table, schema_prefix: str) -> str:
        base, batches = self._folders(table).current()
        query, scans = self._current_rows(table, base, batches)
        folder_names = ",".join(f"{folder.number}{folder.suffix}" for folder in batches)
        base_relation = base and self._whole_relation(table, base)
        query = query.format(
            base=base_relation,
            batches=f"parquet.`{self.path(table)}/{{{folder_names}}}`",
        )
        schema = f"{schema_prefix}{table.layer}"
        location = f"{self.root}/{table.layer}".replace("'", r"\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table.name} AS {query}")
        return f"{schema}.{table.name}"

    def _current_rows(
        self, table: Table, base: Folder | None, batches: list[Folder]
    ) -> tuple[str, dict]:
        """Return a SQL template for the current rows, and the scans for its ``{base}`` and ``{batches}`` placeholders.

        DataFrame readers and published views share the template.
        """
        if not base and not batches:
            raise FileNotFoundError(f"no complete table {table} under {self.root}")
        scans = {"base": self._scan_whole(table, base)} if base else {}
        if batches:
            scans["batches"] = self._folders(table).scan(
                *batches, _batch="integer", _deleted="boolean"
            )
        columns = ", ".join(
            f"`{name}`"
            for name in (
                scans["base"].columns if base else scans["batches"].columns[:-2]
            )
        )
        if table.of_pairs and batches:
            return _active_pairs_sql(table, columns, scans), scans
        base_sql, batches_sql = "{base}", "{batches} WHERE NOT _deleted"
        if table.key and batches:
            join_condition = " AND ".join(
                f"old.{name} <=> new.{name}" for name in table.key
            )
            base_sql = (
                f"{{base}} AS old ANTI JOIN {{batches}} AS new ON {join_condition}"
            )
        if table.key and len(batches) > 1:
            recency_rank = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _batch DESC)"
            batches_sql = f"(SELECT *, {recency_rank} AS _age FROM {{batches}}) WHERE _age = 1 AND NOT _deleted"
        sources = [
            source
            for source, present in ((base_sql, base), (batches_sql, batches))
            if present
        ]
        return (
            " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources),
            scans,
        )


def _beside(table: Table, rows: DataFrame, stored: DataFrame) -> DataFrame:
    join_condition = expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in table.key)
    )
    return rows.join(stored.selectExpr("struct(*) AS stored"), join_condition, "left")


def _active_pairs_sql(
    table: Table, columns: str, scans: Mapping[str, DataFrame]
) -> str:
    """Build SQL for the pairs that have no later tombstone for either member.

    If the tombstones are small enough, they are broadcast to avoid shuffling the pairs.
    """
    pairs_sql = f"SELECT {columns}, _batch FROM {{batches}} WHERE NOT _deleted"
    pairs_sql += (
        f" UNION ALL SELECT {columns}, -1 FROM {{base}}" if "base" in scans else ""
    )
    tombstones_df = scans["batches"].filter("_deleted").select(*table.key)
    hint = (
        "/*+ BROADCAST */"
        if estimate_broadcast_bytes(tombstones_df) <= BROADCAST_BYTES.of(tombstones_df)
        else ""
    )
    anti_joins = [
        f"ANTI JOIN (SELECT {hint} {name}, _batch FROM {{batches}} WHERE _deleted) AS gone "
        f"ON old.{name} = gone.{name} AND old._batch < gone._batch"
        for name in table.key
    ]
    return f"SELECT {columns} FROM ({pairs_sql}) AS old {' '.join(anti_joins)}"


def _folder_relation_sql(stored: DataFrame, path: str) -> str:
    """Build SQL that reads a folder with explicit column types.

    Partition values are otherwise read as strings, and an empty table may have no data files.
    """
    has_files = estimated_bytes(stored) > 1
    casts = [
        f"CAST({f'`{name}`' if has_files else 'NULL'} AS {dtype}) AS `{name}`"
        for name, dtype in stored.dtypes
    ]
    return f"(SELECT {', '.join(casts)} {f'FROM parquet.`{path}`' if has_files else 'WHERE false'})"


def _build_pruning_predicate(keys: DataFrame, table: Table) -> Column:
    """Build a predicate from literals that covers ``keys``, so a scan can prune partitions or skip Parquet pages."""
    if table.partition in table.key:
        column = col(table.partition)
        values = [value for (value,) in keys.select(column).distinct().collect()]
        in_partitions = column.isin([value for value in values if value is not None])
        return in_partitions | column.isNull() if None in values else in_partitions
    if table.sorted_by in table.key:
        column = col(table.sorted_by)
        min_key, max_key, null_count = keys.agg(
            F.min(column), F.max(column), count_if(column.isNull())
        ).first()
        return (
            column.between(min_key, max_key) | column.isNull()
            if null_count
            else column.between(min_key, max_key)
        )
    return lit(True)
