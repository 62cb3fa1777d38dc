"""Sinks: document runs with a commit marker, reports, rejects and outboxes.

Outputs go under an output root that must be shared by every executor. The
root defaults to a ``storeflow`` folder inside the session's checkpoint
directory (``spark.checkpoint.dir``); only a local-mode session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; a local-mode session without one gets its own
    temporary folder (a local session has one machine, so local is shared).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="storeflow-ckpt-")
        sc.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where a job writes its side outputs: ``output_dir`` or a folder under
    the shared checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    base = shared_dir(spark).rstrip("/")
    return f"{base}/storeflow-out"


def new_run_id() -> str:
    return "run-" + uuid.uuid4().hex[:12]


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


#: Stage tables written since the innermost ``stage_tables`` block began.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("stage_tables", default=None)


@contextmanager
def stage_tables() -> Iterator[None]:
    """Delete the stage tables (``cut_lineage``) of this block when it ends,
    also by an error. Also a decorator: a job so marked must return rows that
    it has written elsewhere (``written``, ``read_committed``)."""
    made: list[tuple[SparkSession, str]] = []
    before = _written.set(made)
    try:
        yield
    finally:
        _written.reset(before)
        for spark, path in made:
            folder, fs = _hadoop_path(spark, path)
            fs.delete(folder, True)


#: Spark's setting to drop an execution's shuffle files when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it
    back, so that later stages restart from the table instead of recomputing
    (and a lost executor does not recompute the whole lineage). Nothing reads the
    shuffle files behind the table again, so they go at once. The table goes
    when the surrounding ``stage_tables`` block ends; without one it stays."""
    path = f"{output_root(spark, output_dir)}/stage/{name}-{new_run_id()}"
    if (made := _written.get()) is not None:
        made.append((spark, path))
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a job's result as a table of its own and return it as read back."""
    path = f"{output_root(spark, output_dir)}/results/{name}-{new_run_id()}"
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(actions: list[Callable[[], None]], max_parallel: int = 4) -> None:
    """Run independent Spark actions (writes) from a few driver threads, so
    their jobs share the cluster instead of queueing one after another.
    Every action is awaited; the first failure is raised."""
    if len(actions) <= 1:
        for a in actions:
            a()
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def report_sink(spark: SparkSession, reports: Mapping[str, DataFrame], path: str,
                fmt: str = "parquet") -> dict[str, str]:
    """Write named result tables (for example a detail and its summary).

    ``fmt`` is ``parquet``, ``csv`` (with a header row, for users who open
    the files) or ``both``. Returns the written folder of each table.
    """
    written = {name: f"{path}/{name}" if fmt != "csv" else f"{path}/{name}_csv" for name in reports}

    def write(name: str, df: DataFrame) -> None:
        if fmt != "csv":
            df.write.mode("overwrite").parquet(written[name])
            df = df.sparkSession.read.schema(df.schema).parquet(written[name])  # computed once
        if fmt != "parquet":
            df.write.mode("overwrite").option("header", True).csv(f"{path}/{name}_csv")

    run_concurrently([lambda n=n, d=d: write(n, d) for n, d in reports.items()])
    return written


def reported(spark: SparkSession, rows: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``rows`` as a report of its own, a named table and a CSV with header, and return them as read back."""
    path = f"{output_root(spark, output_dir)}/reports/{name}-{new_run_id()}"
    return spark.read.schema(rows.schema).parquet(report_sink(spark, {name: rows}, path, fmt="both")[name])


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append reject rows ``(... , reason)`` to a rejects table."""
    rejects.write.mode("append").parquet(path)


def write_outbox(requests: DataFrame, path: str, run_id: str) -> None:
    """Append request bodies to an outbox table, one partition per run; a
    rerun with the same run id replaces that run's partition only."""
    (requests.withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


MARKER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
])


def _markers_path(target: str) -> str:
    return f"{target}/_runs"


def committed_runs(spark: SparkSession, target: str) -> DataFrame:
    """Run ids whose commit marker exists under ``target``."""
    path = _markers_path(target)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "run_id string")
    return spark.read.schema(MARKER_SCHEMA).parquet(path).select("run_id").distinct()


def document_sink(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, run_id: str) -> None:
    """Write a set of document tables as one all-or-nothing run.

    Each table is written to ``<target>/<name>/run_id=<run_id>``. A rerun of
    the same run id replaces what it wrote there before, also by an empty
    table. ``read_committed`` only returns rows of runs that have a commit
    marker. An earlier marker is emptied first and the new one written last, so
    a run is invisible while its tables are being replaced or if it fails.
    The tables are written concurrently.
    """
    def write(name: str, df: DataFrame) -> None:
        df.drop("run_id").write.mode("overwrite").parquet(f"{target}/{name}/run_id={run_id}")

    marker = spark.createDataFrame([(run_id, list(tables), None)], MARKER_SCHEMA) \
        .withColumn("committed_at", F.current_timestamp())
    write("_runs", marker.limit(0))
    run_concurrently([lambda n=n, d=d: write(n, d) for n, d in tables.items()])
    write("_runs", marker)


def read_committed(spark: SparkSession, target: str, name: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Rows of table ``name`` from committed runs only. ``schema`` (without
    ``run_id``) lets a table whose runs were all empty be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(
            [f for f in schema.fields if f.name != "run_id"] + [T.StructField("run_id", T.StringType())]))
    df = reader.parquet(f"{target}/{name}")
    return df.join(committed_runs(spark, target), "run_id", "left_semi")


def earlier_rows(spark: SparkSession, target: str, name: str, run_id: str) -> DataFrame | None:
    """Rows of table ``name`` from committed runs other than ``run_id``; None before the first run."""
    others = committed_runs(spark, target).filter(F.col("run_id") != run_id)
    if others.isEmpty() or not path_exists(spark, f"{target}/{name}"):
        return None
    return read_committed(spark, target, name).filter(F.col("run_id") != run_id).drop("run_id")


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, whatever store it is in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _hadoop_path(spark, path)
    return fs.exists(found)


def export_jdbc(tables: Mapping[str, DataFrame], url: str, properties: dict, batch_size: int = 10000,
                num_partitions: int = 8) -> None:
    """Append committed document tables to database tables of the same name.

    Each partition inserts in batches of ``batch_size`` rows over its own
    connection, at most ``num_partitions`` at a time. The database commits
    each partition separately, so this is an export of runs already
    committed as Parquet (``read_committed``), not the commit itself.
    """
    for name, df in tables.items():
        (df.coalesce(num_partitions).write.mode("append")
         .option("batchsize", batch_size).jdbc(url, name, properties=properties))
