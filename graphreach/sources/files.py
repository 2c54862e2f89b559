"""CSV and JSON readers and writers.

Multi-file outputs are written by all tasks in parallel. Where a consumer
needs one file (a CSV report, one JSON document), upstream stages stay
parallel and only the final, already reduced result passes through a single
writer task.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.iterate import _fs_and_path, remove_path


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with a header; pass ``schema`` to keep text ids such as ``007`` intact."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(uri)


#: Text fields unchanged in both directions: blanks stay, and a quote inside quotes is doubled.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_csv_lines(spark: SparkSession, uri: str, fields: list[str]) -> DataFrame:
    """[*fields, rejected]: CSV lines with a header as text fields, none of which may be missing.

    ``rejected`` holds the text of a line that has another number of fields or an empty one, and is null for all others. Write the
    rows before filtering them: with fewer fields to read, Spark would find other lines at fault.
    """
    schema = ", ".join(f"`{f}` string" for f in [*fields, "rejected"])
    rows = spark.read.csv(uri, schema=schema, header=True, columnNameOfCorruptRecord="rejected", **CSV_TEXT)
    missing = F.greatest(*(F.col(f).isNull() for f in fields), F.lit(False))
    line = F.array_join(F.array(*map(F.col, fields)), ",", "")
    return rows.withColumn("rejected", F.coalesce("rejected", F.when(missing, line)))


def write_csv(df: DataFrame, uri: str, header: bool = False) -> None:
    """Write CSV part files in parallel."""
    df.write.mode("overwrite").option("header", header).csv(uri)


def _single_part_to_file(spark: SparkSession, parts_uri: str, file_uri: str, suffix: str) -> None:
    fs, parts = _fs_and_path(spark, parts_uri)
    target = _fs_and_path(spark, file_uri)[1]
    chosen = [s.getPath() for s in fs.listStatus(parts) if s.getPath().getName().startswith("part-")
              and s.getPath().getName().endswith(suffix)]
    if len(chosen) != 1:
        raise RuntimeError(f"expected one part file in {parts_uri}, found {len(chosen)}")
    # An atomic rename that replaces an earlier delivery of the same file.
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(chosen[0], target, _rename_options(jvm, overwrite))
    # The parts folder was written by this call; nothing else is in it.
    remove_path(spark, parts_uri)


def _rename_options(jvm, option):
    array = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    array[0] = option
    return array


def write_single_csv(df: DataFrame, file_uri: str, header: bool = True,
                     order_by: list[str] | None = None, **options) -> str:
    """Deliver a result as exactly one CSV file at ``file_uri``, written with Spark's ``options``.

    Only the final, reduced result (one row per business, say) goes through
    the single writer task; everything upstream stays parallel.
    """
    spark = df.sparkSession
    parts_uri = file_uri + ".parts"
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").options(header=header, **options).csv(parts_uri)
    _single_part_to_file(spark, parts_uri, file_uri, ".csv")
    return file_uri


def read_json_records(spark: SparkSession, uri: str, schema: T.StructType,
                      array: bool | None = None) -> DataFrame:
    """Read exported records written either as JSON arrays or as JSON lines.

    With ``array=None`` each file's layout is detected: a file with a line that starts with ``[`` is read as
    one array, any other as lines, which Spark can split. A field of the schema that names a folder level,
    such as ``split=training``, is taken from there.
    """
    fs, path = _fs_and_path(spark, uri)

    def load(paths: str | list[str], whole: bool) -> DataFrame:
        reader = spark.read.schema(schema).option("multiLine", whole)
        if fs.isDirectory(path):
            reader = reader.option("basePath", uri)
        return reader.json(paths).select(*schema.fieldNames())

    if array is not None:
        return load(uri, array)
    # One row for each file, as many as the driver lists for any read.
    files = (spark.read.text(uri).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.bool_or(F.ltrim("value").startswith("[")).alias("whole")).collect())
    arrays, lines = ([unquote(f.file) for f in files if f.whole == whole] for whole in (True, False))
    parts = [load(paths, whole) for paths, whole in ((arrays, True), (lines, False)) if paths]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


_INDENT = "  "
#: Nulls are written, and times keep their microseconds.
_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_json_lines(df: DataFrame, uri: str, partition_by: str | None = None) -> None:
    """JSON lines, one folder per value of ``partition_by`` (e.g. ``split=training``).

    Null fields are written as JSON null rather than left out.
    """
    writer = df.write.mode("overwrite").options(**_JSON)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(uri)


def _record_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON)


def _field_json(column: F.Column) -> F.Column:
    """One value as JSON: ``to_json`` needs a struct, so the field is cut back out of ``{"f":...}``."""
    whole = F.to_json(F.struct(column.alias("f")), _JSON)
    return F.substring(whole, F.lit(6), F.length(whole) - 6)


def write_json_array(df: DataFrame, uri: str) -> None:
    """Indented JSON arrays: every output file is one complete array.

    Records are written line by line as they come, so a task holds one batch of them. An empty input still
    writes one ``[]`` file.
    """
    import pandas as pd

    def lines(batches):
        held = None
        for pdf in batches:
            records = pdf["record"].tolist()
            if records:
                before = ["["] if held is None else [held + ","]
                held = records.pop()
                yield pd.DataFrame({"value": before + [r + "," for r in records]})
        if held is not None:
            yield pd.DataFrame({"value": [held, "]"]})

    records = df.select(F.concat(F.lit(_INDENT), _record_json(df)).alias("record"))
    records.mapInPandas(lines, "value string").write.mode("overwrite").text(uri)
    if df.sparkSession.read.text(uri).isEmpty():
        _one_line(df.sparkSession, "[]").write.mode("overwrite").text(uri)


def _one_line(spark: SparkSession, line: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(line).alias("value"))


def write_keyed_json(keyed: DataFrame, uri: str, key: str = "key", value: str | None = None) -> None:
    """One indented JSON object from key to value, in the order of the keys.

    The part files, joined in the order of their names, form the object: no task holds more than its own
    records. ``keyed`` has one row per key; rows with a null key are left out. ``value`` names one column; by
    default all columns but the key form the value record. Null fields are written as JSON null.
    """
    spark = keyed.sparkSession
    val = _field_json(F.col(value)) if value else _record_json(keyed.drop(key))
    named = keyed.filter(F.col(key).isNotNull())
    least = named.agg(F.min(key)).first()[0]
    comma = F.when(F.col(key) == F.lit(least), _INDENT).otherwise("," + _INDENT)
    records = (named.select(F.col(key).alias("key"), F.concat(comma, _field_json(F.col(key)), F.lit(": "), val)
                            .alias("value")).orderBy("key").select("value"))
    _one_line(spark, "{").union(records).union(_one_line(spark, "}")).write.mode("overwrite").text(uri)
