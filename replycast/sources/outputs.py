"""Job output tables and reports. Existing data is never overwritten or deleted.

Every write goes to a new folder and becomes visible only once its marker exists in ``_commits``. A job that fails
mid-write therefore leaves earlier data readable, and a replayed micro-batch is detected by its batch id. A table
supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from replycast.sources import storage

# On a local or mounted disk, Hadoop writes a hidden checksum file beside every file. These options disable that for
# one write; the cached file system would ignore the first of them. HDFS and object stores are not affected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class CommittedFolders:
    """A commit log that tracks the numbered, fully written subfolders of a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> dict[int, str]:
        """Return the committed folders by commit id, oldest first."""
        names = storage.list_names(self.spark, f"{self.path}/_commits")
        return {int(name.split("_")[0]): self._folder(name) for name in names}

    @contextmanager
    def commit(self, commit_id: int) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        name = f"{commit_id:09d}_{uuid.uuid4().hex[:8]}"
        yield self._folder(name)
        storage.create_file(self.spark, f"{self.path}/_commits/{name}")

    def _folder(self, name: str) -> str:
        return f"{self.path}/commit={name}"


class VersionedTable(CommittedFolders):
    """A table written as full snapshots. Readers see the latest version."""

    def version(self) -> int:
        """Return the latest version number, starting at 1, or 0 before the first write."""
        return max(self.commits(), default=0)

    def folder(self, version: int | None = None) -> str:
        """Return the folder of a version, by default the latest."""
        commits = self.commits()
        target_version = version or max(commits, default=1)
        if target_version not in commits:
            raise FileNotFoundError(f"{self.path} has no version {target_version}.")
        return commits[target_version]

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder())

    def new_version(self):
        return self.commit(self.version() + 1)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the DataFrame as the next version and return it, read back from storage."""
        with self.new_version() as folder:
            df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)


class IncrementalTable:
    """A table written as numbered batches, with optional merge-on-read.

    ``merge`` combines the rows of several batches into the table's content, for example the latest row per key
    or the sum of its counts. It must give the same result when applied incrementally. An upsert then writes only
    its own batch, and the table is compacted every ``compact_every`` batches so that readers start from that
    snapshot. Without ``merge``, the table is an append-only log; given ``order_by``, its batches are compacted into
    sorted segments of doubling size, so a reader opens only a few folders. With a ``schema``, it can be read while empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        compact_every: int = 50,
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self.partition_by = partition_by
        self.compact_every = compact_every
        self.order_by = order_by
        self._batches = CommittedFolders(spark, f"{path}/batches")
        self._compacted = CommittedFolders(spark, f"{path}/compacted")

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its rows, read back from storage."""
        if batch_id not in self._batches.commits():
            with self._batches.commit(batch_id) as folder:
                df.write.partitionBy(*self.partition_by).parquet(folder)
        compacted = self._compacted.commits()
        if (self.merge or self.order_by) and batch_id - max(
            compacted, default=-1
        ) >= self.compact_every:
            df = self._content(skipping=len(self._current([*compacted, batch_id])) - 1)
            with self._compacted.commit(batch_id) as folder:
                sorted_df = df.orderBy(*self.order_by) if self.order_by else df
                sorted_df.write.partitionBy(*self.partition_by).parquet(folder)
        return self._scan(self._batches, [self._batches.commits()[batch_id]])

    def append(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as the next batch."""
        return self.add(max(self._batches.commits(), default=-1) + 1, df)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the table, including only batches with an id below ``before``."""
        return self._content(before)

    def _content(self, before: float = float("inf"), skipping: int = 0) -> DataFrame:
        compacted = {
            batch_id: folder
            for batch_id, folder in self._compacted.commits().items()
            if batch_id < before
        }
        last_compacted = max(compacted, default=-1)
        uncompacted = [
            folder
            for batch_id, folder in self._batches.commits().items()
            if last_compacted < batch_id < before
        ]
        df = self._scan(self._batches, uncompacted)
        if segments := [
            compacted[batch_id]
            for batch_id in self._current(list(compacted))[skipping:]
        ]:
            df = df.unionByName(self._scan(self._compacted, segments))
        return self.merge(df) if self.merge else df

    def _current(self, compactions: list[int]) -> list[int]:
        """Return the compactions not yet superseded: the latest, or for a log one per set bit of their count."""
        count = len(compactions)
        segment_ends = {
            count >> shift << shift
            for shift in range(1 if self.merge else count.bit_length())
        }
        return [compactions[end - 1] for end in sorted(segment_ends - {0})]

    def _scan(self, parent: CommittedFolders, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.option("basePath", parent.path)
            if folders
            else self.spark.read
        )
        if self.schema:
            return reader.schema(self.schema).parquet(*folders).select(*self.columns)
        return reader.parquet(*folders).drop("commit")


class JobOutput:
    """The output folder for a job's tables and reports. Defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            str(folder)
            if folder
            else f"{storage.get_shared_folder(spark)}/replycast-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def incremental(
        self, name: str, schema: str | None = None, **options: Any
    ) -> IncrementalTable:
        return IncrementalTable(self.spark, self.path(name), schema, **options)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self.table(name).publish(df, partition_by)

    def publish_measured(
        self, name: str, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Publish the DataFrame and compute aggregate metrics over it in the same pass."""
        observation = Observation()
        observed_df = df.observe(
            observation, *[metric.alias(key) for key, metric in metrics.items()]
        )
        return self.publish(name, observed_df), observation.get

    def publish_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write CSV files with a header and spreadsheet-compatible quoting, and return their folder.

        Partitioned exports skip checksum files, because file creation dominates their run time.
        """
        options = NO_CHECKSUM_FILES if partition_by else {}
        with self.table(name).new_version() as folder:
            df.write.options(**options).partitionBy(*partition_by).csv(
                folder,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        return folder

    def record(self, name: str, values: Mapping[str, Any]) -> None:
        """Save parameters or summary metrics as the next version of a JSON report."""
        with self.table(f"reports/{name}").new_version() as folder:
            storage.write_json(
                self.spark,
                f"{folder}/report.json",
                {"recorded_at": datetime.now(UTC), **values},
            )

    def report(self, name: str) -> dict[str, Any]:
        """Read the latest version of the named report."""
        return storage.read_json(
            self.spark, f"{self.table(f'reports/{name}').folder()}/report.json"
        )
