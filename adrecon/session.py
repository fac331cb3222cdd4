"""Where jobs keep the tables they write, and how they write them.

Jobs that persist results (conformed tables, match results, reports, stream
state) write under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that stand as % and their code in the folder names of a partitioned table.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
            )
        root = tempfile.mkdtemp(prefix="adrecon-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    root = _checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "adrecon", f"{name}-{uuid.uuid4().hex[:12]}")


def _located(spark: SparkSession, path: str):
    """The file system that ``path`` lies in, and the path as that knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def _exists(spark: SparkSession, path: str) -> bool:
    store, location = _located(spark, path)
    return store.exists(location)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing only the partitions it produces.

    Replacing partitions takes Spark's driver several steps for each, one after the
    other.  A table that isn't there yet has none to replace, so it is written without them.
    """
    if _exists(df.sparkSession, path):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_folder(df: DataFrame, path: str, keys: list[str], order: tuple[str, ...] = ()) -> None:
    """Write ``df`` with one folder per combination of ``keys``, replacing only those it produces.

    Folder names come from columns of their own, ``<key>_folder``, which are
    never null or empty, so null and blank keys get folders apart and all keys
    keep their values as data.  Rows of a file are sorted by ``order``.  Read
    the table back by naming its columns.

    Where files are mounted, Spark's own writer starts up to four processes for
    each folder, to set permissions, which takes far longer than its rows do.
    So the tasks write a new table there themselves.
    """
    folders = {f"{k}_folder": F.coalesce(F.concat(F.lit("_"), F.col(k).cast("string")), F.lit("none")) for k in keys}
    rows = df.withColumns(folders).sortWithinPartitions(*folders, *order)
    store, location = _located(df.sparkSession, path)
    if store.getUri().getScheme() == "file" and not store.exists(location):
        _write_new_folders(rows, path, list(folders))
    else:
        write_table(rows, path, list(folders))


def _write_new_folders(rows: DataFrame, path: str, folders: list[str]) -> None:
    """Write sorted rows as a new table on a mounted file system; it appears at ``path`` once it is complete."""
    spark = rows.sparkSession
    ship_package(spark)
    store, unfinished = _located(spark, f"{path.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}")
    store.mkdirs(unfinished)
    place = unfinished.toUri().getPath()
    rows.mapInArrow(lambda batches: _write_folders(batches, place, folders), "files long").write.format("noop").mode("overwrite").save()
    if not store.rename(unfinished, _located(spark, path)[1]):
        raise OSError(f"can't put the new table in place at {path}")


def _write_folders(batches: Iterator[pa.RecordBatch], path: str, folders: list[str]) -> Iterator[pa.RecordBatch]:
    """Write a task's rows, sorted by ``folders``, with a file for each folder, and give the number of files."""
    task = TaskContext.get()
    name, files = f"part-{task.partitionId():05d}.parquet", 0
    for values, parts in groupby(_by_folder(batches, folders), lambda part: part[0]):
        folder = os.path.join(path, *[f"{c}={ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', v)}" for c, v in zip(folders, values)])
        os.makedirs(folder, exist_ok=True)
        # Another attempt of the task may be writing the same file.
        unfinished, writer = os.path.join(folder, f"_{name}-{task.taskAttemptId()}"), None
        for some in batched(parts, 50):
            table = pa.Table.from_batches([rows for _, rows in some]).drop_columns(folders)
            writer = writer or pq.ParquetWriter(unfinished, table.schema)
            writer.write_table(table)
        writer.close()
        os.replace(unfinished, os.path.join(folder, name))
        files += 1
    yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})


def _by_folder(batches: Iterator[pa.RecordBatch], folders: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of sorted batches that go to one folder, with its values; a folder's rows may come in several parts."""
    for batch in batches:
        if batch.num_rows:
            changed = reduce(pc.or_, [pc.not_equal(batch[c][1:], batch[c][:-1]) for c in folders])
            starts = [0, *[i + 1 for i in pc.indices_nonzero(changed).to_pylist()]]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield tuple(batch[c][start].as_py() for c in folders), batch.slice(start, end - start)


def read_by_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table of ``write_by_folder``, with its folders listed by a few tasks for each core instead of one for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(setting, usual)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage so later stages that read the result several times do not
    recompute it, and so a lost executor only costs the stage that lost it.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    The Arrow-batched operators send their functions to the workers by
    reference, so the workers must import ``adrecon`` themselves.  The
    package's modules are zipped once per application and added with
    ``addPyFile``, which distributes them to each executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="adrecon-code-"), "adrecon.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
