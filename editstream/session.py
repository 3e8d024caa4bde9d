"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, AQE with skew-join handling and partition coalescing,
    Arrow for pandas transfer and no web UI. Extra ``conf`` entries win.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("editstream")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    do so below this folder, so every executor sees it. When the setting is
    absent the session's warehouse folder (also shared by design) is used;
    a job never falls back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_editstream_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/editstream/{job}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few rows from the driver as a local relation, which needs no job of its own to read.

    ``columns`` is a DDL string; nested rows are dictionaries.
    """
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
