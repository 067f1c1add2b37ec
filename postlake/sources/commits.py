"""A log of the folders that hold a table, so that several jobs can write it at the same time.

``<root>/_log/<n>.json`` says which folders change ``n`` added and dropped.  A writer
puts its rows in new folders first and then claims the next number; of several
writers exactly one gets it, and the others look at the table again before they
try the one after.  Readers take the folders that are live after the last change,
so they never see half of a write.  Dropped folders keep their files: a reader that
started earlier can finish, and no job deletes what another one wrote.

A change can carry the name of its writer and a batch number.  A batch that is
already in the log is not written again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlake.session import checkpoint_root
from postlake.sources.files import matching

#: Every so many changes the log repeats all live folders, so that a reader opens few files.
FULL_EVERY = 50

#: How many tasks Spark lists folders with: by default one for each, which takes longer than the listing.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Snapshot:
    """The table after change ``number``; -1 before the first one."""

    number: int = -1
    live: frozenset[str] = frozenset()
    batches: dict[str, int] = field(default_factory=dict)

    def has(self, writer: str | None, batch: int) -> bool:
        return writer is not None and self.batches.get(writer, -1) >= batch

    def after(self, entry: dict) -> Snapshot:
        live = entry["live"] if "live" in entry else self.live.difference(entry["dropped"]).union(entry["added"])
        return Snapshot(entry["number"], frozenset(live), self.batches | entry["batches"])


#: Up to so many ids are sent to every task that looks for them.
FEW_IDS = 1_000_000

#: From the table as it is: folders to add and to drop.
Change = Callable[[Snapshot], tuple[Iterable[str], Iterable[str]]]


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def read_text(spark: SparkSession, name: str) -> str:
    path, files = _path(spark, name)
    stream = files.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create(spark: SparkSession, name: str, text: str) -> bool:
    """Create a small file; false if it exists.  Of several writers exactly one succeeds, and no reader sees a part of it.

    The text goes to a file of its own first, which then takes the name.  Stores like
    HDFS refuse to rename onto an existing file; on a local disk only a hard link does.
    """
    path, files = _path(spark, name)
    folder = name.rpartition("/")[0]
    draft, _ = _path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if files.makeQualified(path).toUri().getScheme() == "file":
            os.link(files.makeQualified(draft).toUri().getPath(), files.makeQualified(path).toUri().getPath())
        else:
            fs = spark._jvm.org.apache.hadoop.fs
            plain = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
            fs.FileContext.getFileContext(files.getUri(), files.getConf()).rename(draft, path, plain)
    except Exception:
        if matching(spark, name):
            return False
        raise
    finally:
        files.delete(draft, False)
    return True


def snapshot(spark: SparkSession, root: str, number: int | None = None) -> Snapshot:
    """The table after its last change, or after change ``number``."""
    log = f"{root.rstrip('/')}/_log"
    numbers = sorted(int(f.rpartition("/")[2].removesuffix(".json")) for f in matching(spark, f"{log}/*.json"))
    numbers = [n for n in numbers if number is None or n <= number]
    now = Snapshot()
    for n in [n for n in numbers if n >= numbers[-1] // FULL_EVERY * FULL_EVERY]:
        now = now.after(json.loads(read_text(spark, f"{log}/{n}.json")))
    return now


def commit(spark: SparkSession, root: str, change: Change, writer: str | None = None, batch: int = 0) -> bool:
    """Apply ``change`` to the newest table, again if another writer was faster; false if this batch is in the log already.

    A change that adds and drops nothing leaves the log as it is, unless it closes a batch.
    """
    while True:
        now = snapshot(spark, root)
        if now.has(writer, batch):
            return False
        added, dropped = map(sorted, change(now))
        if not (added or dropped or writer):
            return True
        entry = {"number": now.number + 1, "added": added, "dropped": dropped, "batches": {writer: batch} if writer else {}}
        if entry["number"] % FULL_EVERY == 0:
            then = now.after(entry)
            entry |= {"live": sorted(then.live), "batches": then.batches}
        if create(spark, f"{root.rstrip('/')}/_log/{entry['number']}.json", json.dumps(entry)):
            return True


def put(rows: DataFrame, root: str, parts: list[str], mark: str = "") -> list[str]:
    """Write rows below ``root`` by ``parts`` and return their folders, which are not live yet and whose names hold ``mark``.

    As nobody reads them before they are live, tasks put their files in place
    themselves, which spares the driver a rename for each.
    """
    name = f"write={mark}{uuid.uuid4().hex}"
    rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(*parts).parquet(f"{root.rstrip('/')}/{name}")
    found = matching(rows.sparkSession, f"{root.rstrip('/')}/{name}" + "/*=*" * len(parts))
    return [name + f.rpartition(name)[2] for f in found]


def read_folders(spark: SparkSession, root: str, folders: Iterable[str], schema: StructType) -> DataFrame:
    """The rows in some folders of the table, with the values in the folders' names as columns."""
    paths = [f"{root.rstrip('/')}/{f}" for f in sorted(folders)]
    if not paths:
        return spark.createDataFrame([], schema)
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def value(folder: str, part: str) -> str:
    """What a folder's name says of ``part``."""
    return dict(p.split("=", 1) for p in folder.split("/"))[part]


def place(folder: str, parts: list[str]) -> tuple[str, ...]:
    """The write of a folder and its ``parts``, as the columns of its rows have them in text form; a null is ``None``."""
    plain = lambda v: "None" if v == "__HIVE_DEFAULT_PARTITION__" else str(int(v)) if v.isdecimal() else v
    return (value(folder, "write"), *(plain(value(folder, p)) for p in parts))


def without_ids(spark: SparkSession, root: str, ids: DataFrame, schema: StructType, parts: list[str],
                put_rows: Callable[[DataFrame], list[str]]) -> None:
    """Remove the rows whose ``id`` is in ``ids``, rewriting only the folders that hold such rows.

    ``parts`` are the columns that tell the folders of one write apart.  When the ids
    are few, the table's rows are not shuffled to find them.
    """
    checkpoint_root(spark)
    gone = ids.select("id").distinct().checkpoint()
    gone = F.broadcast(gone) if gone.count() <= FEW_IDS else gone
    whole = StructType([*(f for f in schema if f.name != "write"), StructField("write", StringType())])

    def change(now: Snapshot) -> tuple[list[str], list[str]]:
        rows = read_folders(spark, root, now.live, whole).join(gone, "id", "left_semi")
        hit = {tuple(map(str, r)) for r in rows.select("write", *parts).distinct().collect()}
        old = [f for f in now.live if place(f, parts) in hit]
        kept = read_folders(spark, root, old, whole).join(gone, "id", "left_anti")
        return put_rows(kept) if old else [], old

    commit(spark, root, change)
