"""Writers for stage outputs and the shared work folder.

Stage tables are written as Parquet (or CSV with a header and quoted multi-line
fields, or UTF-8 JSON lines) into a folder of their own. Jobs that must persist a
stage write it under the cluster's shared ``spark.checkpoint.dir``; only when that
setting is absent in a local-mode session is a fresh local folder created and
recorded; a cluster session without the setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only when none is configured."""
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # Executors on other machines cannot read a folder on this one.
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placelens-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one stage under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a stage table without any index column; CSV gets a header and quoted fields."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("quoteAll", False).csv(path)
    elif fmt == "json":
        writer.option("encoding", "UTF-8").json(path)
    else:
        writer.parquet(path)
    return path


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write nested records as UTF-8 JSON lines, one record per line."""
    return write_table(df, path, "json", mode)


def persisted(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back (cuts lineage)."""
    path = write_table(df, work_dir(spark, name))
    return spark.read.parquet(path)
