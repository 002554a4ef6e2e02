"""Parquet tables with atomic commits, for appends and upserts that may be interrupted.

A commit writes each of its parts to `<part>/commit=<n>` and then an empty marker file. Readers
only see commits that have a marker, so an interrupted write leaves the table unchanged and the
next attempt overwrites the partial output. Assumes a single writer at a time.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from roadtide.runtime import run_concurrently
from roadtide.sources.files import Location

# Commits between full snapshots of an upserted table. Limits how much history readers scan.
SNAPSHOT_EVERY = 16


class StaleTableError(ValueError):
    """An incremental table was created from different inputs or settings."""

    def __init__(self, table_dir: str, changed: Sequence[str]):
        super().__init__(
            f"{table_dir} was begun before a change of {', '.join(changed)}; "
            "restore that, or use another output folder"
        )


def require_same_lineage(spark: SparkSession, table_dir: str, lineage: dict) -> None:
    """Record an incremental table's lineage, or raise if it differs from the stored lineage.

    A stale table is not rebuilt, because it may contain rows whose source data no longer exists.
    """
    lineage_file = Location(spark, f"{table_dir}/_basis.json")
    if not (lineage_file.exists() and lineage_file.size()):
        lineage_file.write_text(json.dumps(lineage))
    stored = json.loads(lineage_file.read_text())
    if changed := [
        name for name in stored | lineage if stored.get(name) != lineage.get(name)
    ]:
        raise StaleTableError(table_dir, changed)


class CommitLog:
    """Append-only tables that are committed together, declared as `part_name=schema`."""

    def __init__(
        self, spark: SparkSession, table_dir: str, **schemas: StructType | str
    ):
        self.spark = spark
        self.folder = table_dir
        self.schemas = schemas

    def commit_count(self) -> int:
        """Return the number of completed commits, which is also the next commit ID."""
        markers = Location(self.spark, f"{self.folder}/_commits")
        return markers.file_count() if markers.exists() else 0

    def commit(self, **parts: DataFrame) -> None:
        """Atomically append rows to the named parts. An interrupted commit changes none of them."""
        commit_id = self.commit_count()
        unchanged_parts = self.schemas.keys() - parts.keys()
        parts |= {
            part: self._history(part, range(0)).drop("commit")
            for part in unchanged_parts
        }
        writes = (
            partial(self._write, part, commit_id, df) for part, df in parts.items()
        )
        run_concurrently(self.spark, *writes)
        Location(self.spark, f"{self.folder}/_commits/{commit_id}").write_text("")

    def read(self, part: str = "rows") -> DataFrame:
        return self._history(part, range(self.commit_count())).drop("commit")

    def _write(self, part: str, commit_id: int, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{part}/commit={commit_id}", "overwrite")

    def _history(self, part: str, commits: range) -> DataFrame:
        reader = self.spark.read.schema(self.schemas[part])
        if not commits:
            return reader.parquet().withColumn("commit", lit(0))
        base = f"{self.folder}/{part}"
        return reader.option("basePath", base).parquet(
            *(f"{base}/commit={n}" for n in commits)
        )


class KeyedCommitLog(CommitLog):
    """A commit log that upserts its `rows` part: a new row replaces the one with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: Sequence[str],
        **schemas: StructType | str,
    ):
        super().__init__(spark, table_dir, **schemas)
        self.key = list(key)

    def commit(self, **parts: DataFrame) -> None:
        commit_id = self.commit_count()
        if commit_id and commit_id % SNAPSHOT_EVERY == 0:
            changes = parts["rows"].withColumn("commit", lit(commit_id))
            parts["rows"] = self._newest(changes.unionByName(self._since_snapshot()))
        super().commit(**parts)

    def read(self, part: str = "rows") -> DataFrame:
        return (
            self._newest(self._since_snapshot())
            if part == "rows"
            else super().read(part)
        )

    def _since_snapshot(self) -> DataFrame:
        num_commits = self.commit_count()
        snapshot_id = max(num_commits - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        return self._history("rows", range(snapshot_id, num_commits))

    def _newest(self, history: DataFrame) -> DataFrame:
        row = struct(*(name for name in history.columns if name != "commit"))
        return (
            history.groupBy(self.key)
            .agg(max_by(row, "commit").alias("row"))
            .select("row.*")
        )
