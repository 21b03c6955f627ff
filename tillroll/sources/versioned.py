"""Several Parquet tables published together: readers see all of a load or none of it.

Plain Parquet has no multi-table transaction, so a load writes every table's new rows into
fresh, never-reused folders first and then appends one small file to a commit log naming, for
each table, the folders that make up the new version. The log file is written by a single task
and appears at job commit, so a version is either fully listed or not at all. Readers take the
newest version in the log and ignore any folder it does not name, such as the output of a load
stopped part way; a restarted load simply writes new folders. Earlier folders are never
rewritten, which is what makes the previous version stay readable while a load runs.

Layout below ``root``::

    data/<table>/<segment id>/part-*.parquet
    _log/part-*.parquet   rows: (version, table_name, segment, rows, mode, schema_json, txn)

A commit may carry a transaction tag (a streaming query's name and micro-batch id); a commit
whose tag is already in the log is skipped, so a micro-batch replayed after a failure is
written once. One writer at a time is assumed per root.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = (
    "version bigint, table_name string, segment string, rows bigint, mode string, "
    "schema_json string, txn string"
)


# Data folders written by this process.
_written: set[str] = set()


class LoadInterrupted(RuntimeError):
    """Raised by a publish asked to stop part way (a failure drill)."""


class VersionedTables:
    """A set of tables under one root folder, published in whole versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The newest version's log rows, read once and refreshed after this writer's commits.
        self._latest: list | None = None

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def _log(self) -> list:
        if self._latest is None:
            self._latest = self._read_latest()
        return self._latest

    def _read_latest(self) -> list:
        """The newest version's log rows, in one job: one row per (table, segment), bounded by
        the tables and the segments a table keeps between compactions."""
        if not self._has_log():
            return []
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
        newest = log.agg(F.max("version").alias("_v"))
        return log.join(newest, log.version == newest._v).drop("_v").collect()

    def _has_log(self) -> bool:
        """Whether anything was ever published here. A log that exists but can't be read is an error,
        not an empty target."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.log_dir)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def refresh(self) -> None:
        """Forget the cached state, to see versions committed by another writer."""
        self._latest = None

    def version(self) -> int:
        rows = self._log()
        return int(rows[0]["version"]) if rows else 0

    def tables(self) -> list[str]:
        return sorted({r["table_name"] for r in self._log()})

    def _state(self) -> dict[str, dict]:
        state: dict[str, dict] = {}
        for r in self._log():
            entry = state.setdefault(
                r["table_name"], {"segments": [], "rows": 0, "schema": r["schema_json"]}
            )
            if r["segment"]:
                entry["segments"].append(r["segment"])
                entry["rows"] += int(r["rows"])
        return state

    def read(self, table: str) -> DataFrame:
        """The table as of the newest complete version."""
        state = self._state()
        if table not in state:
            raise KeyError(f"table {table!r} has no published version under {self.root}")
        entry = state[table]
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if not entry["segments"]:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/{table}/{s}" for s in entry["segments"]]
        return self.spark.read.schema(schema).parquet(*paths)

    def row_counts(self) -> dict[str, int]:
        """Rows per table in the newest version, from the log, without reading the data."""
        return {t: e["rows"] for t, e in self._state().items()}

    def stage(
        self, tables: dict[str, DataFrame], interrupt_after: int | None = None, split_by: str | None = None
    ) -> "Staged":
        """Write each table's rows into a fresh folder that no reader sees yet. Returns the staged
        folders, readable for checks before they are committed. ``interrupt_after`` stops after
        that many tables are written (a failure drill). Tables with a column ``split_by`` get a
        subfolder for each of its values, so readers that filter by it open only those."""
        staged = Staged(self)
        for i, (name, df) in enumerate(tables.items()):
            if interrupt_after is not None and i >= interrupt_after:
                raise LoadInterrupted(f"stopped after {i} of {len(tables)} tables")
            segment = uuid.uuid4().hex
            path = f"{self.root}/data/{name}/{segment}"
            counted = Observation(f"rows_{segment}")
            writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if split_by in df.columns:
                writer = writer.partitionBy(split_by)
            _written.add(path)
            writer.parquet(path)
            staged.add(name, segment, path, df.schema, int(counted.get["rows"]))
        return staged

    def remove_old_versions(self) -> list[str]:
        """Delete the data folders of earlier versions, so that rows taken out of the tables are gone from
        storage too. Jobs still reading an earlier version fail.

        Only folders that this process wrote are deleted; the others are returned."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir).where("segment <> ''")
        segments = {(r["table_name"], r["segment"]) for r in log.select("table_name", "segment").distinct().collect()}
        current = {(r["table_name"], r["segment"]) for r in self._log()}
        left = []
        for table, segment in sorted(segments - current):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data/{table}/{segment}")
            files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if f"{self.root}/data/{table}/{segment}" in _written:
                files.delete(path, True)
            elif files.exists(path):
                left.append(f"{self.root}/data/{table}/{segment}")
        return left

    def has_txn(self, txn: str) -> bool:
        """Whether a commit tagged ``txn`` is already in the log."""
        if not self._has_log():
            return False
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
        return not log.where(log.txn == txn).isEmpty()

    def commit(self, staged: "Staged", mode: str = "append", txn: str | None = None) -> dict[str, int]:
        """Make staged tables visible as one new version and return the rows added per table.

        ``mode`` append adds the rows to each table's current content; replace makes them the
        whole content of each staged table. Tables not staged keep their content. A commit
        tagged with a ``txn`` already in the log is skipped and its staged folders removed."""
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be append or replace, got {mode!r}")
        if txn is not None and self.has_txn(txn):
            staged.discard()
            return {}
        state = self._state()
        version = self.version() + 1
        log_rows = []
        for name in sorted(set(state) | set(staged.segments)):
            replaced = mode == "replace" and name in staged.segments
            entries = [] if replaced else [(s, 0) for s in state.get(name, {}).get("segments", [])]
            if entries:
                # Only totals are needed, so carried segments keep their rows on the first entry.
                entries[0] = (entries[0][0], state[name]["rows"])
            if name in staged.segments:
                entries.append((staged.segments[name], staged.rows(name)))
            schema_json = staged.schemas[name] if name in staged.segments else state[name]["schema"]
            for segment, rows in entries or [("", 0)]:
                log_rows.append((version, name, segment, rows, mode, schema_json, txn))
        self.spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_dir
        )
        self._latest = None
        return {name: staged.rows(name) for name in staged.segments}

    def publish(
        self,
        tables: dict[str, DataFrame],
        mode: str = "append",
        interrupt_after: int | None = None,
        txn: str | None = None,
        split_by: str | None = None,
    ) -> dict[str, int]:
        """Stage and commit in one step: all tables become visible together or not at all."""
        if txn is not None and self.has_txn(txn):
            return {}
        return self.commit(self.stage(tables, interrupt_after, split_by), mode, txn)


class Staged:
    """Tables written by one load but not yet visible."""

    def __init__(self, store: VersionedTables):
        self.store = store
        self.segments: dict[str, str] = {}
        self.paths: dict[str, str] = {}
        self.schemas: dict[str, str] = {}
        self._rows: dict[str, int] = {}

    def add(self, name: str, segment: str, path: str, schema: StructType, rows: int) -> None:
        self.segments[name] = segment
        self.paths[name] = path
        self.schemas[name] = schema.json()
        self._rows[name] = rows

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schemas[name]))
        return self.store.spark.read.schema(schema).parquet(self.paths[name])

    def rows(self, name: str) -> int:
        if name not in self._rows:
            self._rows[name] = self.read(name).count()
        return self._rows[name]

    def discard(self) -> None:
        """Remove the folders this load staged; they were never visible to readers."""
        spark = self.store.spark
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths.values():
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths.clear()
        self.segments.clear()
