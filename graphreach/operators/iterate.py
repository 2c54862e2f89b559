"""Resumable rounds for iterative jobs.

Each completed round of an iterative algorithm is written as a Parquet table
under one state folder (``round=00007``). Writing cuts the lineage, so the
plan of round k never contains rounds 0..k-1, and a job that stops (driver
restart, lost executors) resumes from the last round whose write committed.
Spark's ``_SUCCESS`` marker tells a committed round from a partial one.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def remove_path(spark: SparkSession, uri: str) -> None:
    """Remove a folder this job wrote earlier in the same run."""
    fs, path = _fs_and_path(spark, uri)
    if fs.exists(path):
        fs.delete(path, True)


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, uri: str) -> str | None:
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_fingerprint(spark: SparkSession, uris: list[str]) -> str:
    """Changes whenever a file under one of the paths is added, removed or written again."""
    seen = []
    for uri in uris:
        fs, path = _fs_and_path(spark, uri)
        files = fs.listFiles(path, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
        seen.append((uri, sorted(found)))
    return hashlib.md5(json.dumps(seen).encode()).hexdigest()[:16]


def committed_folders(spark: SparkSession, uri: str, prefix: str) -> list[str]:
    """Names of the folders under ``uri`` that start so and whose write was committed, in order."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(n for n in names if n.startswith(prefix) and path_exists(spark, f"{uri}/{n}/_SUCCESS"))


class RoundStore:
    """Committed rounds of one iterative job, kept as Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str, keep_all: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keep_all = keep_all
        self._written: list[int] = []

    def _round_uri(self, k: int) -> str:
        return f"{self.folder}/round={k:05d}"

    def committed(self, k: int) -> bool:
        return path_exists(self.spark, f"{self._round_uri(k)}/_SUCCESS")

    def latest(self) -> int | None:
        """Number of the last committed round, or None when nothing is saved."""
        fs, path = _fs_and_path(self.spark, self.folder)
        if not fs.exists(path):
            return None
        best = None
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not name.startswith("round="):
                continue
            k = int(name.split("=", 1)[1])
            if self.committed(k) and (best is None or k > best):
                best = k
        return best

    def load(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self._round_uri(k))

    def save(self, k: int, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write round k, then return it read back, with the lineage cut."""
        df.write.mode("overwrite").parquet(self._round_uri(k))
        if meta is not None:
            self.save_meta(k, meta)
        self._written.append(k)
        if not self.keep_all:
            # Earlier rounds written by this run are no longer needed; rounds
            # found on disk from an earlier run are left alone.
            for old in self._written[:-2]:
                remove_path(self.spark, self._round_uri(old))
            self._written = self._written[-2:]
        return self.spark.read.schema(df.schema).parquet(self._round_uri(k))

    def save_meta(self, k: int, meta: dict) -> None:
        write_text_file(self.spark, f"{self.folder}/meta-{k:05d}.json", json.dumps(meta))

    def meta(self, k: int) -> dict | None:
        text = read_text_file(self.spark, f"{self.folder}/meta-{k:05d}.json")
        return json.loads(text) if text else None


def materialize(spark: SparkSession, df: DataFrame, uri: str, **options: str) -> DataFrame:
    """Write an intermediate table once, with these options of the Parquet writer, and read it back.

    Used where a result is read by several later stages, or where its contents
    must not change if a stage is recomputed after a failure.
    """
    if not path_exists(spark, f"{uri}/_SUCCESS"):
        df.write.mode("overwrite").options(**options).parquet(uri)
        # With a known schema, Spark starts no job to find it.
        return spark.read.schema(df.schema).parquet(uri)
    return spark.read.parquet(uri)
