"""Read landed files into DataFrames, keeping values as unmodified strings."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    now,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from trustlake.functions.reuse import built_once
from trustlake.operators.joins import salted_join
from trustlake.sources.filesystem import list_files, literal_pattern, read_file_prefixes
from trustlake.sources.scratch import materialize

# RFC 4180: a quote inside a value is doubled, and a quoted value may span lines. Multiline files aren't
# splittable, so a feed's read parallelism is limited to its number of files.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a file's header record and line separator. Only the first _MAX_HEADER_BYTES are searched.
_HEADER_PATTERN = re.compile(rb'[\r\n]*(?:"[^"]*"|[^\r\n])*(?:\r\n?|\n)?')
_MAX_HEADER_BYTES = 16 * 1024

# By default, file streams skip files over a week older than the newest one, such as a late-arriving backlog.
_FILE_STREAM_OPTIONS = {
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": "1000",
    "recursiveFileLookup": "true",
}

# Metadata columns added on read: the raw text of any record with the wrong number of fields,
# the file name, the landing time and the load time.
MALFORMED_COLUMN = "malformed_record"
INGEST_METADATA_COLUMNS = (MALFORMED_COLUMN, "file_name", "landed_at", "loaded_at")


def read_csv(
    spark: SparkSession, patterns: Sequence[str], line_sep: str | None = None
) -> list[DataFrame]:
    """Return one DataFrame per distinct header, with its columns as strings followed by ``INGEST_METADATA_COLUMNS``.

    Spark applies one header to all files in a scan, and normalizes line endings inside values unless ``lineSep``
    is set. Files are therefore grouped by header and line separator first.
    """
    paths = [path for pattern in patterns for path in list_files(spark, pattern)]
    files_by_header = defaultdict(list)
    for path, header in zip(
        paths, read_file_prefixes(spark, paths, _MAX_HEADER_BYTES, _HEADER_PATTERN)
    ):
        files_by_header[header.decode("utf-8-sig", "replace").lstrip("\r\n")].append(
            literal_pattern(path)
        )

    def read_group(header: str, files: list[str]) -> DataFrame:
        line = header.rstrip("\r\n")
        reader = spark.read.options(
            **_build_csv_options(line_sep or header.removeprefix(line))
        )
        return _with_lineage(
            reader.csv(
                files,
                _build_string_schema(_normalize_column_names(next(csv.reader([line])))),
            )
        )

    return [read_group(header, files) for header, files in files_by_header.items()]


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Trim and lowercase column names, appending the column index to empty, duplicate or reserved ones."""
    names = []
    for index, name in enumerate(name.strip(" ").lower() for name in header or [""]):
        names.append(
            f"{name}_{index}"
            if name in ("", *names, *INGEST_METADATA_COLUMNS)
            else name
        )
    return names


def read_csv_stream(
    spark: SparkSession,
    pattern: str,
    header: Sequence[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Stream CSV files that share one header, parsed as in ``read_csv``. A mismatched header fails the query."""
    reader = spark.readStream.options(
        **_build_csv_options(line_sep), **_FILE_STREAM_OPTIONS, enforceSchema=False
    )
    return _with_lineage(reader.csv(pattern, _build_string_schema(header)))


def _build_csv_options(line_sep: str | None) -> dict[str, str]:
    return (
        CSV_DIALECT
        | {"columnNameOfCorruptRecord": MALFORMED_COLUMN}
        | ({"lineSep": line_sep} if line_sep else {})
    )


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*header, MALFORMED_COLUMN)]
    )


def _with_lineage(df: DataFrame) -> DataFrame:
    return df.select("*", *_file_lineage(), now().alias("loaded_at"))


@built_once
def _file_lineage() -> tuple[Column, Column]:
    # Spark returns file names percent-encoded.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return file_name.alias("file_name"), col("_metadata.file_modification_time").alias(
        "landed_at"
    )


def stream_file_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream the ``path`` of each new file without opening it, up to 1,000 files per micro-batch."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        spark.readStream.options(**_FILE_STREAM_OPTIONS)
        .load(pattern, "binaryFile", schema)
        .select("path")
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their per-file ``line_no``, without shuffling a whole file into one partition.

    Lines are numbered within each input split, and only the per-split line counts are accumulated per file.
    """
    raw_lines = spark.read.text(list(map(literal_pattern, paths)), lineSep="\n").select(
        *_file_lineage(),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    split_keys = ["file_name", "split_start"]
    lines = materialize(raw_lines.withColumn("read_as", monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("read_as").alias("last_read_as"))
        .select(*split_keys, (cumulative_lines - col("last_read_as")).alias("shift"))
    )
    line_no = (col("read_as") + col("shift")).alias("line_no")
    return salted_join(lines, offsets, split_keys).select(
        "file_name", line_no, "line", "landed_at"
    )
