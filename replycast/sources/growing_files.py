"""A streaming source that tails append-only text files, which Spark's built-in file source reads only once.

The stream offset maps each file to its size. A line belongs to the byte range that contains its line feed, and readers
scan backwards for the start of their first line. Partial lines are therefore deferred without keeping any state.
"""

import json
import os
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RANGE_BYTES = 16 * 2**20
LOOK_BACK_BYTES = 2**16


def tail_lines(
    spark: SparkSession, path: str, unended_objects: bool = False
) -> DataFrame:
    """Stream each complete ``line`` under ``path`` with its ``file_id``, ``file_name`` and ``line_end`` byte offset.

    ``path`` is a file or directory on any file system that PyArrow can open from a URI. With ``unended_objects``, an
    unterminated last line is emitted once it is a complete JSON object. A missing path yields no lines until it
    exists, and a truncated file is treated as a new file.
    """
    spark.dataSource.register(FileTailDataSource)
    reader = spark.readStream.format(FileTailDataSource.name()).option(
        "unended_objects", unended_objects
    )
    lines = reader.load(path if ":" in path.split("/")[0] else os.path.abspath(path))
    file_columns = [
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
    ]
    return lines.select(*file_columns, "line_end", "line")


class ByteRange(NamedTuple):
    """A split of the bytes appended to a file in one micro-batch, in which it grew from ``old_size`` to ``new_size``."""

    path: str
    start: int
    stop: int
    old_size: int
    new_size: int


class FileTailDataSource(DataSource):
    def schema(self) -> str:
        return "path string, line_end bigint, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FileTailStreamReader(
            self.options["path"], self.options["unended_objects"] == "true"
        )


class FileTailStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, unended_objects: bool):
        self.uri = uri
        self.unended_objects = unended_objects

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        root = filesystem.get_file_info(posixpath.normpath(path))
        selector = fs.FileSelector(root.path, allow_not_found=True, recursive=True)
        entries = [] if root.is_file else filesystem.get_file_info(selector)
        visible_entries = [
            file
            for file in entries
            if not any(f"/{prefix}" in file.path[len(root.path) :] for prefix in "._")
        ]
        return dict(
            sorted(
                (file.path, file.size)
                for file in [root, *visible_entries]
                if file.is_file and file.size
            )
        )

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        """Split the appended bytes into ranges and pack them into partitions of about ``RANGE_BYTES`` each."""
        task_ranges, remaining_bytes = [[]], RANGE_BYTES
        for path, size in end.items():
            old_size = start.get(path, 0) if start.get(path, 0) <= size else 0
            for range_start in range(old_size, size, RANGE_BYTES):
                if remaining_bytes <= 0:
                    task_ranges = [*task_ranges, []]
                    remaining_bytes = RANGE_BYTES
                task_ranges[-1].append(
                    ByteRange(
                        path,
                        range_start,
                        min(range_start + RANGE_BYTES, size),
                        old_size,
                        size,
                    )
                )
                remaining_bytes -= task_ranges[-1][-1].stop - range_start
        return list(map(InputPartition, task_ranges))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        for part in partition.value:
            with filesystem.open_input_file(part.path) as file:
                lines = self._lines(file, part)
            if lines:
                decoded_lines = [
                    line.decode("utf-8", "replace") for line in lines.values()
                ]
                yield pa.record_batch(
                    {
                        "path": [part.path] * len(lines),
                        "line_end": list(lines),
                        "line": decoded_lines,
                    }
                )

    def _lines(self, file: pa.NativeFile, part: ByteRange) -> dict[int, bytes]:
        line_prefix = _read_line_prefix(file, part.start)
        prior_batch_prefix = line_prefix[
            : max(len(line_prefix) - (part.start - part.old_size), 0)
        ]
        if self.unended_objects and _is_json_object(prior_batch_prefix):
            line_prefix = line_prefix.removeprefix(prior_batch_prefix)
        *lines, remainder = (
            line_prefix + file.read_at(part.stop - part.start, part.start)
        ).split(b"\n")
        if (
            self.unended_objects
            and part.stop == part.new_size
            and _is_json_object(remainder)
        ):
            lines.append(remainder)
        offset = part.start - len(line_prefix)
        return {(offset := offset + len(line) + 1): line for line in lines}


def _read_line_prefix(file: pa.NativeFile, position: int) -> bytes:
    chunks = []
    while position:
        size = min(position, LOOK_BACK_BYTES)
        _, newline, chunk = file.read_at(size, position - size).rpartition(b"\n")
        chunks.append(chunk)
        position = 0 if newline else position - size
    return b"".join(reversed(chunks))


def _is_json_object(line: bytes) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False
