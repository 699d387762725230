"""A Parquet table with atomic batch updates.

Plain Parquet folders cannot be updated in place. A merge instead writes the affected hash buckets
to a new folder, then adds a small commit file that maps every bucket to its folder. Readers use
the latest commit, so they never see a partial merge. An append commits its rows unmerged, leaving
readers and a later compaction to combine them. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakecensus.functions.sql_text import quote
from lakecensus.sources import files

DEFAULT_BUCKETS = 8
# Each task writes one file per bucket. Above this file count, shuffling by bucket is cheaper.
_MAX_UNSORTED_FILES = 1000
# Above this many appends, file listing on read costs more than a compaction would.
_MAX_APPENDS = 200


@dataclass(frozen=True)
class _Commit:
    buckets: int
    version: int = 0
    batch_no: int = -1
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"commits/{self.version:012d}.json"

    @property
    def paths(self) -> set[str]:
        """All paths required to read this commit, relative to the table root."""
        bucket_paths = self.folders.values()
        return {
            self.file,
            *self.appended,
            *bucket_paths,
            *map(posixpath.dirname, bucket_paths),
        }


class StoredTable:
    """A hash-bucketed table at ``path``. Rows with the same ``bucket_by`` key are merged together.

    ``buckets`` is fixed by the first merge. More buckets make a small batch cheaper to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark, self._path = spark, path
        self._bucket_by = [quote(name) for name in bucket_by]
        self._buckets = buckets
        self._own_paths: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit and can be read."""
        return self._last_commit().schema is not None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, including uncompacted appends."""
        commit = self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been merged into {self._path} yet")
        return self._read_folders(commit, [*commit.folders.values(), *commit.appended])

    def append(self, df: DataFrame) -> None:
        """Append rows matching the table schema without reading or rewriting existing data."""
        previous = self._last_commit()
        folder = self._new_folder(previous.version + 1)
        df.write.mode("append").parquet(f"{self._path}/{folder}")
        appended = [*previous.appended, folder]
        self._commit(previous, schema=df.schema.jsonValue(), appended=appended)

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the appended rows into their buckets."""
        self.merge(self.read().limit(0), combine)

    def needs_compaction(self) -> bool:
        """Return whether appends exceed the buckets in size or ``_MAX_APPENDS`` in number.

        The size threshold keeps the rewrite cost proportional to the input.
        """
        commit = self._last_commit()
        appended_bytes, merged_bytes = (
            sum(
                files.total_bytes(self._spark, f"{self._path}/{folder}")
                for folder in folders
            )
            for folders in (commit.appended, commit.folders.values())
        )
        return appended_bytes > merged_bytes or len(commit.appended) > _MAX_APPENDS

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_no: int | None = None,
    ) -> None:
        """Rewrite the affected buckets by applying ``combine`` to their existing and new rows.

        A ``batch_no`` at or below the last one merged is a replay and is skipped. Pass one if the
        merge is not idempotent, as with sums.
        ``updates_df`` is evaluated twice, so cache it if it is expensive or comes from a stateful
        streaming operator.
        """
        previous = self._last_commit()
        if previous.appended:
            updates_df = updates_df.unionByName(
                self._read_folders(previous, previous.appended)
            )
        bucket = pmod(xxhash64(*self._bucket_by), lit(previous.buckets)).cast("string")
        # This also fully consumes a replayed batch, which a stream needs to commit its state.
        affected = [row[0] for row in updates_df.select(bucket).distinct().collect()]
        if batch_no is not None and batch_no <= previous.batch_no:
            return

        input_df = updates_df
        if old_folders := [
            previous.folders[name] for name in affected if name in previous.folders
        ]:
            existing_df = self._read_folders(previous, old_folders)
            input_df = existing_df.select(*map(quote, updates_df.columns)).unionByName(
                updates_df
            )
        merged_df = combine(input_df)
        bucketed_df = merged_df.withColumn("bucket", bucket)
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        if shuffle_partitions * len(affected) > _MAX_UNSORTED_FILES:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        written = self._write(bucketed_df, previous.version + 1)

        unchanged = {
            name: path
            for name, path in previous.folders.items()
            if name not in affected
        }
        self._commit(
            previous,
            batch_no=previous.batch_no if batch_no is None else batch_no,
            schema=merged_df.schema.jsonValue(),
            folders=unchanged | written,
            appended=[],
        )

    def _commit(self, previous: _Commit, **changes) -> None:
        commit = replace(previous, version=previous.version + 1, **changes)
        files.create_text(
            self._spark, f"{self._path}/{commit.file}", json.dumps(asdict(commit))
        )
        self._own_paths.add(commit.file)
        self._remove_own_paths(keep=previous.paths | commit.paths)

    def _last_commit(self) -> _Commit:
        names = files.list_names(self._spark, f"{self._path}/commits")
        if not names:
            return _Commit(self._buckets)
        text = files.read_text(self._spark, f"{self._path}/commits/{names[-1]}")
        return _Commit(**json.loads(text))

    def _read_folders(self, commit: _Commit, folders: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))

    def _new_folder(self, version: int) -> str:
        parent = f"{self._path}/data"
        target = files.make_unique_folder(
            self._spark, parent, f"v{version}", temporary=False
        )
        self._own_paths.add(relative_path := target.removeprefix(f"{self._path}/"))
        return relative_path

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write a new version's buckets and return their folders, relative to the table root."""
        folder = self._new_folder(version)
        df.write.mode("append").partitionBy("bucket").parquet(f"{self._path}/{folder}")
        names = files.list_names(self._spark, f"{self._path}/{folder}")
        bucket_paths = {
            name.removeprefix("bucket="): f"{folder}/{name}" for name in names
        }
        self._own_paths.update(bucket_paths.values())
        return bucket_paths

    def _remove_own_paths(self, keep: set[str]) -> None:
        """Delete paths written by this instance that the last two commits no longer reference."""
        for path in self._own_paths - keep:
            files.remove(self._spark, f"{self._path}/{path}")
        self._own_paths &= keep
