"""Delivery files: exact file names, dated folders, read-back manifests.

Spark writes ``part-*`` files. To hand the vendor files with exact names, rows
are written with ``partitionBy(file_name)`` into a staging folder this run
creates (one task per file, so each folder holds a single part), and each part
is then renamed through the Hadoop ``FileSystem`` API. Only the list of file
names ever reaches the driver.

A delivery lives in one dated folder. Publishing a rerun of a date moves the
previous folder aside under ``_superseded/`` and renames the new one into
place, so a date's files are replaced as a whole; nothing outside the run's
own staging folder is deleted. The two renames are not atomic: if the second
fails, the previous folder is moved back and the error is raised.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that write values exactly as they are: no trimming, empty stays empty, quotes doubled.
_CSV_WRITE = {
    "header": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    # One file per name even where the cluster caps records per file.
    "maxRecordsPerFile": "0",
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _jvm_path(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _jvm_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` to ``dst`` (creating its parent folder); raises when the file system refuses."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; bookkeeping names starting with ``_`` or ``.`` are left out."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def set_aside(spark: SparkSession, folder: str, name: str) -> str | None:
    """Moves ``folder/name`` under ``folder/_superseded``; returns its new path, or None if there was no such file."""
    path = f"{folder.rstrip('/')}/{name}"
    if not exists(spark, path):
        return None
    aside = f"{folder.rstrip('/')}/_superseded/{name}-{uuid.uuid4().hex[:12]}"
    rename(spark, path, aside)
    return aside


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this run created itself."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass
class Staging:
    """A fresh staging folder under a delivery root, created and removed by one run."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.path = f"{self.root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        self.ready = f"{self.path}/ready"

    def write_per_name(self, df: DataFrame, name_col: str, sep: str, order: list[str] | None = None,
                       options: dict | None = None) -> list[str]:
        """Writes one delimited file per distinct ``name_col`` value into ``ready/<name>``.

        ``name_col`` is not written. Rows are sorted within each file by
        ``order`` so reruns produce identical files. ``options`` adds writer
        options (a timestamp format, for instance).
        """
        out = f"{self.path}/w-{uuid.uuid4().hex[:8]}"
        parts = df.repartition(name_col)
        if order:
            parts = parts.sortWithinPartitions(name_col, *order)
        parts.write.partitionBy(name_col).options(sep=sep, **_CSV_WRITE).options(**(options or {})).csv(out)
        return self._adopt(out, name_col)

    def write_single(self, df: DataFrame, file_name: str, sep: str, order: list[str] | None = None) -> str:
        """Writes ``df`` as one delimited file ``ready/<file_name>``, with a header even when empty."""
        out = f"{self.path}/w-{uuid.uuid4().hex[:8]}"
        one = df.repartition(1)
        if order:
            one = one.sortWithinPartitions(*order)
        one.write.options(sep=sep, **_CSV_WRITE).csv(out)
        parts = [n for n in list_names(self.spark, out) if n.startswith("part-")]
        if len(parts) != 1:
            raise OSError(f"expected one part file in {out}, found {len(parts)}")
        rename(self.spark, f"{out}/{parts[0]}", f"{self.ready}/{file_name}")
        return file_name

    def _adopt(self, out: str, name_col: str) -> list[str]:
        names = []
        prefix = f"{name_col}="
        for folder in list_names(self.spark, out):
            if not folder.startswith(prefix):
                continue
            name = _unescape(folder[len(prefix):])
            parts = [n for n in list_names(self.spark, f"{out}/{folder}") if n.startswith("part-")]
            if len(parts) != 1:
                raise OSError(f"expected one part file for {name}, found {len(parts)}")
            rename(self.spark, f"{out}/{folder}/{parts[0]}", f"{self.ready}/{name}")
            names.append(name)
        return names

    def publish_files(self, target: str) -> None:
        """Moves each ready file into ``target``, setting any same-named earlier file aside."""
        for name in list_names(self.spark, self.ready):
            final = f"{target.rstrip('/')}/{name}"
            aside = set_aside(self.spark, target, name)
            try:
                rename(self.spark, f"{self.ready}/{name}", final)
            except Exception:
                if aside is not None:
                    rename(self.spark, aside, final)
                raise

    def publish(self, target: str) -> None:
        """Makes ``ready/`` the content of ``target``, moving any previous content aside."""
        if not exists(self.spark, self.ready):
            fs, p = _jvm_path(self.spark, self.ready)
            fs.mkdirs(p)
        aside = set_aside(self.spark, *target.rstrip("/").rsplit("/", 1))
        try:
            rename(self.spark, self.ready, target)
        except Exception:
            if aside is not None:
                rename(self.spark, aside, target)
            raise

    def close(self) -> None:
        remove_own(self.spark, self.path)


def _unescape(value: str) -> str:
    """Reverses the %XX escaping Spark applies to partition folder names."""
    return unquote(value)


def read_back(spark: SparkSession, folder: str, sep: str, names: list[str] | None = None) -> DataFrame:
    """Per file of ``folder``: ``file_name`` and ``n_rows``, its data records with the header excluded.

    Files are parsed as delimited text with the writer's quoting, so a value
    holding a line break counts once. Files with no data rows are listed with 0.
    """
    names = names if names is not None else list_names(spark, folder)
    listed = spark.createDataFrame([(n,) for n in names], "file_name string")
    if not names:
        return listed.withColumn("n_rows", F.lit(0).cast("bigint"))
    rows = (spark.read.options(sep=sep, header="true", multiLine="true", quote='"', escape='"')
            .csv([f"{folder.rstrip('/')}/{n}" for n in names])
            .select(F.col("_metadata.file_name").alias("file_name"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows")))
    return listed.join(rows, "file_name", "left").select(
        "file_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
