"""File listing and small-file I/O via the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Maximum number of files read concurrently. Object stores have high latency but handle parallel requests well.
_MAX_OPEN_FILES = 16


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    jvm_path = _get_java_class(spark, _HADOOP_PATH_CLASS)(path)
    return jvm_path.getFileSystem(_get_hadoop_conf(spark)), jvm_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or ()
    )


def list_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield files that match a glob pattern, recursing into matching directories but skipping their hidden entries."""
    fs, jvm_path = hadoop_path(spark, pattern)
    for status in fs.globStatus(jvm_path) or ():
        path = status.getPath().toString()
        yield from (
            [path]
            if status.isFile()
            else list_files(spark, f"{literal_pattern(path)}/[^_.]*")
        )


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as file:
        return file.readAllBytes().decode()


def read_file_prefixes(
    spark: SparkSession, paths: Sequence[str], max_bytes: int, regex: re.Pattern[bytes]
) -> list[bytes]:
    """Return the ``regex`` match in the first ``max_bytes`` of each file, decompressing based on its extension."""
    hadoop_conf = _get_hadoop_conf(spark)
    path_class = _get_java_class(spark, _HADOOP_PATH_CLASS)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_prefix(path: str) -> bytes:
        jvm_path = path_class(path)
        codec = codec_factory.getCodec(jvm_path)
        raw_stream = jvm_path.getFileSystem(hadoop_conf).open(jvm_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as file:
            return regex.match(bytes(file.readNBytes(max_bytes)))[0]

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_prefix, paths))


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
