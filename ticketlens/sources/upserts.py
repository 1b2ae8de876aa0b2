"""A stored table with one current row per key, updated by merging batches.

A merged batch is one more part: a folder with the batch's newest row per key.  A new
part absorbs its neighbour while that is at most half as large again, so the number of parts grows with the
logarithm of the table's size, and so does the number of times that a row is rewritten.  A batch is written once,
together with the parts that it absorbs.  Reads merge the
parts; a compacted table has one and is read as it is.  A merge writes its part first and then a new
version of the list of parts, so a stopped merge leaves the table as it was, and the last batch of each source,
which the list names, is not merged again.  Folders that a newer list no longer names stay until their owner removes them.

One job at a time writes to a table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import BROADCAST_ROW_LIMIT, broadcast_if_small
from ..operators.versions import latest_versions
from ..session import checkpointed
from .files import _fs_and_path

TASK_ROWS = 500_000  # about the most rows that one task merges


@dataclass
class _Parts:
    """One version of the table: folders with their numbers of rows, oldest first, and each source's last batch."""

    version: int = 0
    folders: list[tuple[str, int]] = field(default_factory=list)
    merged: dict[str, str] = field(default_factory=dict)


class CurrentTable:
    """The newest row of every ``key`` by ``version_col``, ties to the greatest row, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "summons_number", version_col: str = "recorded_at"):
        self.spark, self.path, self.key, self.version_col = spark, path.rstrip("/"), key, version_col

    def _parts(self) -> _Parts:
        fs, pattern = _fs_and_path(self.spark, f"{self.path}/_versions/*.json")
        names = sorted(str(found.getPath()) for found in fs.globStatus(pattern) or [])
        if not names:
            return _Parts()
        return _Parts(**json.loads(self.spark.read.text(names[-1], wholetext=True).first()[0]))

    def _commit(self, parts: _Parts) -> None:
        """Make a new version visible at once: it is written beside the others and then renamed."""
        fs, draft = _fs_and_path(self.spark, f"{self.path}/_drafts/{uuid.uuid4().hex}")
        _, final = _fs_and_path(self.spark, f"{self.path}/_versions/{parts.version:012d}.json")
        fs.mkdirs(final.getParent())
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(parts.__dict__).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another job")

    def _stored(self, folders: list[tuple[str, int]]) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{self.path}/{name}") for name, _ in folders]

    def _newest(self, rows: list[DataFrame], size: int) -> DataFrame:
        """The newest of ``size`` rows per key.  A large table is merged by more tasks, not by larger ones."""
        merged = rows[0]
        for more in rows[1:]:
            merged = merged.unionByName(more)
        tasks = ceil(size / TASK_ROWS)
        if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            merged = merged.repartition(tasks, self.key)
        return latest_versions(merged, self.key, self.version_col)

    def newest(self, rows: list[DataFrame], size: int) -> DataFrame:
        """The newest of ``size`` rows per key, for writing: only rows whose key occurs several times are shuffled whole.

        The keys are counted first.  If very many occur several times, all rows are shuffled.
        """
        merged = rows[0]
        for more in rows[1:]:
            merged = merged.unionByName(more)
        often = checkpointed(merged.groupBy(self.key).agg(F.count("*").alias("_times")).where("_times > 1"))
        keys, repeats = often.agg(F.count("*"), F.sum("_times")).first()
        if keys > BROADCAST_ROW_LIMIT:
            return self._newest(rows, size)
        told = merged.join(F.broadcast(often), self.key, "left")
        once = F.col("_times").isNull() & F.col(self.key).isNotNull()
        return told.where(once).select(*merged.columns).unionByName(
            self._newest([told.where(~once).select(*merged.columns)], repeats or 0))

    def _read(self, folders: list[tuple[str, int]]) -> DataFrame:
        rows = self._stored(folders)
        return self._newest(rows, sum(n for _, n in folders)) if len(rows) > 1 else rows[0]

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        name = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return name, self.spark.read.parquet(f"{self.path}/{name}").count()

    def merge(self, rows: DataFrame, source: str, batch: str = "") -> None:
        """Upsert rows.  Where ``batch`` is the last one merged from ``source``, nothing changes."""
        parts = self._parts()
        if parts.merged.get(source) == batch:
            return
        first, size = len(parts.folders), rows.count()
        while first and parts.folders[first - 1][1] <= 1.5 * size:
            first -= 1
            size += parts.folders[first][1]
        folders = [*parts.folders[:first], self._write(self.newest([*self._stored(parts.folders[first:]), rows], size))]
        self._commit(_Parts(parts.version + 1, folders, {**parts.merged, source: batch}))

    def compact(self) -> None:
        """Rewrite the table as one part, which reads take as it is.  A compacted table is left alone."""
        parts = self._parts()
        if len(parts.folders) > 1:
            self._commit(_Parts(parts.version + 1, [self._write(self._read(parts.folders))], parts.merged))

    def replaced_by(self, rows: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """The keys of ``rows`` that the table holds, and its current rows of these keys; None before the first merge.

        Keys are compared alone, so whole rows are shuffled only for keys found in both.
        """
        folders = self._parts().folders
        if not folders:
            return None
        stored = self._stored(folders)
        held = stored[0].select(self.key)
        for more in stored[1:]:
            held = held.union(more.select(self.key))
        shared = checkpointed(rows.select(self.key).distinct().join(held, self.key, "left_semi"))
        keys = broadcast_if_small(shared)
        found = [part.join(keys, self.key, "left_semi") for part in stored]
        return keys, self._newest(found, shared.count() * len(found)) if len(found) > 1 else found[0]

    def merged(self) -> dict[str, str]:
        """The sources merged so far, in order, with the last batch of each."""
        return self._parts().merged

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        folders = self._parts().folders
        return self._read(folders) if folders else None
