"""Published result tables: versioned folders that readers only see once complete.

Each publish writes the table into a new ``<root>/<name>/data/v=<version>`` folder and, only
after that write has committed, a one-line marker ``<root>/<name>/commits/v=<version>``.
Readers take the newest committed version, so a stopped run never leaves a partial or mixed
table visible and a rerun simply publishes a newer version. Earlier versions are never deleted
by the library; retention is left to the storage's own policies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.sources.delimited import read_delimited, write_delimited
from custlens.sources.storage import new_version


def _table_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish(df: DataFrame, root: str, name: str, fmt: str = "csv", **options: str) -> str:
    """Write ``df`` as a new committed version of table ``name`` under ``root``; returns its data folder.

    Other formats than CSV take the writer's ``options``.
    """
    version = new_version()
    path = f"{_table_root(root, name)}/data/v={version}"
    if fmt == "csv":
        write_delimited(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    marker = df.sparkSession.createDataFrame([(version,)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{_table_root(root, name)}/commits/v={version}")
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Data folder of the newest committed version of ``name``, or None when there is none."""
    commits = f"{_table_root(root, name)}/commits"
    try:
        markers = spark.read.option("recursiveFileLookup", "true").schema("value string").text(commits)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    newest = markers.agg(F.max("value").alias("version")).first()
    if newest is None or newest["version"] is None:
        return None
    return f"{_table_root(root, name)}/data/v={newest['version']}"


def read_published(spark: SparkSession, root: str, name: str, schema: StructType,
                   fmt: str = "csv") -> DataFrame | None:
    """The newest committed version of a published table with its declared schema; None if absent."""
    folder = latest_version(spark, root, name)
    if folder is None:
        return None
    if fmt == "csv":
        return read_delimited(spark, folder, schema)
    return spark.read.schema(schema).format(fmt).load(folder)
