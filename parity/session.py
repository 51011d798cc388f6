"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Fix the settings that results depend on.

    Time keys are compared as UTC wall-clock values, so the session time zone is
    pinned to UTC. AQE re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting protects joins on hot keys.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their reports, staged changes and repaired tables below it, so the
    files outlive any single executor. A session without the setting is refused: a folder
    of this machine alone would not be seen by the others.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines share when the session is built")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/parity/{job}/run={run_id or new_run_id()}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_changing = threading.RLock()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what is planned or started inside, put back afterwards. One thread at a time has its own."""
    with _changing:
        before = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


#: About this many rows, and bytes of them, to a task where an aggregate keeps one entry for each row.
ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = "16m"


def materialize_spread(df, rows: int):
    """:func:`materialize` for an aggregate over about ``rows`` different keys: the number of tasks follows them.

    A task's hash table then has the same size whatever the table's. Spark fixes the plan of ``df``
    when it is cached, so the settings hold for this one alone.
    """
    spark = df.sparkSession
    parts = max(shuffle_partitions(spark), 1 + rows // ROWS_PER_TASK)
    with settings(spark, {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK}):
        df.persist()
    return materialize(df)


def materialize(df):
    """Stores ``df`` in the checkpoint folder and returns it read from there.

    Cuts the lineage: later plans start from the stored rows, stay shallow for
    the optimizer (adaptive re-planning revisits the whole plan after every
    stage), keep the stored partitioning so a following window or aggregate on
    the same columns needs no new shuffle, and a lost executor re-reads the
    stored rows instead of recomputing their inputs. The rows are computed once:
    they are cached while the checkpoint is written, then released.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
