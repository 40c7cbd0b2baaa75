"""A fact table whose deliveries are committed one by one, each whole or not at all.

Rows are written as Parquet files that no reader looks at yet. A load is committed when
one small file appears in the table's log, which names the folders it added and says what
became of each delivery. Readers follow the log. So a load that stops, even during its
commit, shows nothing, and a version that someone reads never changes under them. The log
is also the record of processed deliveries, and lies with the data: any later session finds
both by the table's name.

What belongs to a load beside its rows (changes of the analytics, quarantined records,
erased customers) is named in the log too, so it appears with the load.

The table has one writer at a time. Committing over a load that came in between fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from meterline.operators.trend_deltas import trend_deltas
from meterline.schema import FACT_COLUMNS, LOADED, PARTITION_COLUMN, USAGE_FIELDS
from meterline.sources.fact_table import SORT_COLUMNS, STORED_COLUMNS, prepare_session
from meterline.sources.workspace import COMPRESSION, file_system, shared_root

# A folder of files that appear and disappear together: rows of one month from one delivery or
# from neighbours that were loaded together, or merged ones.
PIECE = "struct<load_id: string, unit: string, event_month: date, rows: bigint, files: bigint, bytes: bigint>"
LOG_SCHEMA = (
    "run bigint, place bigint, batch_id bigint, status string, staged bigint, inserted bigint, version bigint, "
    f"added array<{PIECE}>, removed array<{PIECE}>, recalled array<bigint>, side_load string, sides array<string>, "
    "renewed boolean"
)
# What a load may keep beside its rows.
DELTAS, QUARANTINE, ERASED = "deltas", "quarantine", "erased"
QUARANTINE_SCHEMA = "batch_id bigint, line_no bigint, customer_id int, invalid_fields array<string>, missing_fields array<string>"
ERASED_SCHEMA = "customer_id int"
MERGED = "merged"

FOLDER_COLUMNS = ("load_id", "unit", PARTITION_COLUMN)
FILE_SCHEMA = StructType(
    [
        *USAGE_FIELDS,
        StructField("event_uuid", StringType()),
        StructField("source_batch_id", LongType()),
        StructField("source_line_no", LongType()),
        StructField("load_id", StringType()),
        StructField("unit", StringType()),
        StructField(PARTITION_COLUMN, DateType()),
    ]
)


@dataclass(frozen=True)
class Processed:
    """What became of one delivery, in the order of their processing."""

    batch_id: int
    status: str
    staged: int
    inserted: int


def _key(piece: Row) -> tuple:
    return piece["load_id"], piece["unit"], piece["event_month"]


class VersionedTable:
    """A handle on the table of one name; opening it needs nothing but the name."""

    def __init__(self, spark: SparkSession, name: str):
        prepare_session(spark)
        self.spark = spark
        self.name = name
        self.folder = f"{shared_root(spark)}/meterline/tables/{name}"
        # Folders that this handle wrote, which are the only ones it may remove.
        self._written: set[tuple] = set()
        self._written_sides: set[tuple[str, str]] = set()

    # Reading

    def log(self) -> DataFrame:
        """One row for each processed delivery and each merge, in the order of (run, place)."""
        fs, folder = file_system(self.spark, f"{self.folder}/log")
        if not fs.exists(folder):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/log")

    def processed(self) -> DataFrame:
        """The deliveries processed so far: run, batch_id, status, staged, inserted and version."""
        return self.log().where("batch_id IS NOT NULL").select("run", "batch_id", "status", "staged", "inserted", "version")

    def recalled(self) -> DataFrame:
        """batch_id of the deliveries withdrawn so far."""
        return self.log().select(F.explode("recalled").alias("batch_id")).distinct()

    def standing(self) -> DataFrame:
        """batch_id of the deliveries that loaded and were not withdrawn."""
        return self.processed().where(F.col("status") == LOADED).select("batch_id").join(self.recalled(), "batch_id", "left_anti")

    def pieces(self, version: int | None = None) -> list[Row]:
        """The folders that make up a version, the latest by default."""
        return self._pieces(version)[0]

    def months(self) -> list[dt.date]:
        """Months that hold data, from the log; no data is read."""
        return sorted({piece[PARTITION_COLUMN] for piece in self.pieces()})

    def _pieces(self, version: int | None) -> tuple[list[Row], set[str]]:
        """The folders of a version, and the loads of which it lacks some."""
        held, gone, partial, rewritten = {}, set(), set(), False
        for entry in self.log().where("added IS NOT NULL OR removed IS NOT NULL").orderBy("run", "place").collect():
            later = version is not None and entry["version"] is not None and entry["version"] > version
            if later:
                partial.update(piece["load_id"] for piece in entry["added"] or [])
                continue
            rewritten |= entry["version"] is None and bool(entry["removed"])
            for piece in entry["removed"] or []:
                gone.add(_key(piece))
                held.pop(_key(piece), None)
            held |= {_key(piece): piece for piece in entry["added"] or []}
        if version is not None and version < self.last_version() and rewritten:
            raise ValueError(f"version {version} of {self.name} was merged with later ones, or customers were erased from it")
        return list(held.values()), partial | {load_id for load_id, _, _ in gone}

    def last_version(self) -> int:
        return self.log().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def stored(self, version: int | None = None) -> DataFrame:
        """All stored columns of a version. Later loads do not change what the result shows."""
        rows = self._stored(version)
        if version is None or version >= self.last_version():
            return rows
        # Deliveries that were loaded together may share files.
        later = self.processed().where(F.col("version") > version).select(F.col("batch_id").alias("source_batch_id"))
        return rows.join(later, "source_batch_id", "left_anti").select(*STORED_COLUMNS)

    def _stored(self, version: int | None) -> DataFrame:
        pieces, partial = self._pieces(version)
        # A load that is there as a whole is read by its one folder, which is faster to list.
        whole = sorted({piece["load_id"] for piece in pieces} - partial)
        return self._read([(load_id,) for load_id in whole] + [_key(piece) for piece in pieces if piece["load_id"] in partial])

    def rows(self, version: int | None = None) -> DataFrame:
        """The fact rows of a version as readers see them."""
        return self.stored(version).select(*FACT_COLUMNS)

    def read(self, pieces: list[Row]) -> DataFrame:
        """All stored columns of some pieces, and their unit."""
        return self._read([_key(piece) for piece in pieces], "unit")

    def _read(self, folders: list[tuple], *more: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], FILE_SCHEMA).select(*STORED_COLUMNS, *more)
        return self._files(*[self._path(*folder) for folder in folders]).select(*STORED_COLUMNS, *more)

    def _files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(FILE_SCHEMA).option("basePath", f"{self.folder}/data").parquet(*paths)

    def _path(self, *values: object) -> str:
        return "/".join([f"{self.folder}/data", *[f"{name}={value}" for name, value in zip(FOLDER_COLUMNS, values)]])

    def deltas(self) -> DataFrame:
        """What each committed delivery added to the analytics, as trend_deltas gives it."""
        found = self._side(DELTAS, trend_deltas(self._read([])).schema)
        return found.join(self.recalled(), "batch_id", "left_anti")

    def quarantined(self) -> DataFrame:
        """Every record that made its delivery fail, with the columns at fault."""
        return self._side(QUARANTINE, QUARANTINE_SCHEMA)

    def erased(self) -> DataFrame:
        """customer_id of everyone whose usage must not be stored."""
        return self._side(ERASED, ERASED_SCHEMA)

    def _side(self, kind: str, schema: StructType | str) -> DataFrame:
        """What committed loads keep beside their rows, since it was last renewed as a whole."""
        loads = self.log().where(F.array_contains("sides", kind)).select("run", "side_load", "renewed").collect()
        since = max((load["run"] for load in loads if load["renewed"]), default=0)
        paths = [self._side_path(kind, load["side_load"]) for load in loads if load["run"] >= since]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _side_path(self, kind: str, load_id: str) -> str:
        return f"{self.folder}/{kind}/load_id={load_id}"

    # Writing

    def write_side(self, kind: str, load_id: str, rows: DataFrame) -> None:
        """Write what a load keeps beside its rows; it counts once a commit names it."""
        rows.write.option("compression", COMPRESSION).parquet(self._side_path(kind, load_id))
        self._written_sides.add((kind, load_id))

    def write_deltas(self, load_id: str) -> None:
        """Write what the rows written under load_id add to the analytics; merged rows were there before."""
        self.write_side(DELTAS, load_id, trend_deltas(self._files(self._path(load_id)).where(F.col("unit") != MERGED)))

    def write(self, rows: DataFrame, load_id: str) -> dict[str, list[Row]]:
        """Write rows (stored columns and unit) under a new load_id; the new pieces by unit.

        Each task writes one file for each unit and month that it holds. Nothing shows the
        files until they are committed.
        """
        out = rows.withColumn("load_id", F.lit(load_id)).select(*FILE_SCHEMA.fieldNames())
        out = out.sortWithinPartitions("unit", *SORT_COLUMNS)
        (
            out.write.mode("append")
            .option("parquet.bloom.filter.enabled#customer_id", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .option("parquet.bloom.filter.candidates.number", "8")
            .option("compression", COMPRESSION)
            .partitionBy(*FOLDER_COLUMNS)
            .parquet(f"{self.folder}/data")
        )
        fs, folder = file_system(self.spark, self._path(load_id))
        if not fs.exists(folder):
            return {}
        files = self._files(self._path(load_id)).groupBy(
            *FOLDER_COLUMNS, "_metadata.file_path", F.col("_metadata.file_size").alias("size")
        )
        pieces = files.count().groupBy(*FOLDER_COLUMNS).agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
        )
        found = defaultdict(list)
        for piece in pieces.collect():
            found[piece["unit"]].append(piece)
            self._written.add(_key(piece))
        return found

    def rows_by_delivery(self, load_id: str) -> dict[int, int]:
        """Rows that a load wrote for each delivery."""
        counts = self._files(self._path(load_id)).groupBy("source_batch_id").count()
        return {row["source_batch_id"]: row["count"] for row in counts.toLocalIterator()}

    def commit(self, deliveries: list[Processed], pieces: dict[int, list[Row]], load_id: str) -> None:
        """Make deliveries part of the table, in order; each that adds rows makes a version.

        pieces has the new pieces by the first delivery with rows in them. What was written
        beside the rows under load_id becomes part of the table too.
        """
        run, version = self._last_run() + 1, self.last_version()
        entries = [self._sides_of(load_id)]
        for delivery in deliveries:
            version += bool(delivery.inserted)
            entry = {**vars(delivery), "version": version if delivery.inserted else None}
            added = pieces.get(delivery.batch_id)
            entries.append(entry | {"added": [piece.asDict() for piece in added or []] or None})
        self._append(run, entries)

    def withdraw(self, batch_ids: list[int], old: list[Row], new: list[Row], load_id: str) -> None:
        """Take deliveries back: new pieces take the place of old ones, as a version. Earlier versions stay."""
        entry = {"recalled": batch_ids, "version": self.last_version() + 1, **self._swap(old, new)}
        self._append(self._last_run() + 1, [self._sides_of(load_id) | entry])

    def replace(self, old: list[Row], new: list[Row], load_id: str | None = None) -> None:
        """Let new pieces take the place of old ones in every version; no version is made.

        With load_id, what was written beside the rows under it replaces all that earlier
        loads wrote of the same kinds. Replaced files that this handle wrote are removed.
        Those of earlier sessions stay, unread, for the storage's own rules.
        """
        sides = self._sides_of(load_id) | {"renewed": True} if load_id else {}
        self._append(self._last_run() + 1, [sides | self._swap(old, new)])
        # No version shows them any more, nor what earlier recalls left for earlier versions.
        unread = self._written - {_key(piece) for piece in self.pieces()}
        for folder in unread:
            self._remove(self._path(*folder))
        self._written -= unread
        replaced = {side for side in self._written_sides if side[0] in sides.get("sides", ()) and side[1] != load_id}
        for side in replaced:
            self._remove(self._side_path(*side))
        self._written_sides -= replaced

    def _swap(self, old: list[Row], new: list[Row]) -> dict:
        return {"added": [piece.asDict() for piece in new], "removed": [piece.asDict() for piece in old]}

    def _sides_of(self, load_id: str) -> dict:
        return {"side_load": load_id, "sides": sorted(kind for kind, load in self._written_sides if load == load_id)}

    def _remove(self, path: str) -> None:
        fs, folder = file_system(self.spark, path)
        fs.delete(folder, True)

    def _last_run(self) -> int:
        return self.log().agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]

    def _append(self, run: int, entries: list[dict]) -> None:
        """Add one file to the log: it is written under a name that readers skip, then renamed."""
        numbered = [{"run": run, "place": place, **entry} for place, entry in enumerate(entries)]
        text = "\n".join(json.dumps(entry, default=str) for entry in numbered)
        fs, hidden = file_system(self.spark, f"{self.folder}/log/_{uuid.uuid4().hex}")
        _, named = file_system(self.spark, f"{self.folder}/log/{run:012d}.json")
        stream = fs.create(hidden)
        stream.write(bytearray(text.encode()))
        stream.close()
        if fs.exists(named) or not fs.rename(hidden, named):
            raise RuntimeError(f"another load of {self.name} was committed in between")
