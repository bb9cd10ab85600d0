"""Versioned datasets: each version is written to its own folder, and a
version becomes current only once its commit record exists.

Commit records are rows appended to a ``_commits`` JSON dataset under the
root. A job that stops mid-write leaves a folder without a commit record,
which readers ignore, so rerunning the step is safe.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "seq long, path string, parts array<string>"


def _commits(spark: SparkSession, root: str):
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the latest committed version, or None before the first commit."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    rows = commits.orderBy(F.col("seq").desc()).limit(1).collect()
    return rows[0].path if rows else None


def new_version_path(spark: SparkSession, root: str) -> tuple[int, str]:
    """The next version number and a fresh folder for it."""
    commits = _commits(spark, root)
    last = None
    if commits is not None:
        last = commits.agg(F.max("seq")).collect()[0][0]
    seq = 0 if last is None else last + 1
    return seq, f"{root}/versions/v{seq:06d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, root: str, seq: int, path: str, parts: list[str] | None = None) -> None:
    """Make ``path`` the current version, or only that of the named ``parts``."""
    spark.createDataFrame([(seq, path, parts)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root}/{COMMITS}"
    )


def current_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """For a dataset committed part by part: the folders in force, and the parts for
    which each is the latest."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    newest = F.max(F.struct("seq", "path"))["path"].alias("path")
    latest = commits.select("seq", "path", F.explode("parts").alias("part")).groupBy("part").agg(newest)
    rows = latest.groupBy("path").agg(F.sort_array(F.collect_list("part")).alias("parts")).orderBy("path").collect()
    return {r.path: r.parts for r in rows}


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The folder one run of a job writes into.

    Without ``out_dir``: a fresh folder under the shared work folder. With it:
    a new version folder under ``out_dir``, which :func:`commit_output` makes
    current once every write has finished; a rerun therefore replaces the
    output without deleting anything, and a run that stops early leaves the
    previous output in force.
    """
    if out_dir is None:
        from kvbatch.sources.workspace import fresh_dir

        return fresh_dir(spark, name)
    return new_version_path(spark, out_dir)[1]


def commit_output(spark: SparkSession, out_dir: str | None, folder: str) -> None:
    """Make ``folder`` (from :func:`output_folder`) the current output."""
    if out_dir is None:
        return
    seq = int(folder.rsplit("/v", 1)[1].split("-", 1)[0])
    commit_version(spark, out_dir, seq, folder)
