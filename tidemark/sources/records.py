"""ICU record files: one ``Time,Parameter,Value`` file per record.

The line table has one row per data line: ``record_id`` (file stem), ``set_name`` (folder),
``line_no`` (data line number in the file), ``time_text`` (elapsed ``HH:MM``), ``parameter`` and
``value``. It can come from the raw files (``read_record_files``) or from a Parquet copy of the
lines. Parsing then classifies each line, quarantines unknown names and merges readings into the
long ``observations`` layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timeparse
from tidemark.functions.vocab import RECORD_ID_PARAMETER, RECORD_VARIABLES
from tidemark.operators.merge import merge_readings

LINE_COLUMNS = ["record_id", "set_name", "line_no", "time_text", "parameter", "value"]
OBSERVATION_KEY = ["record_id", "t", "variable"]


def read_record_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw record files (``<set>/<record_id>.txt``, header ``Time,Parameter,Value``) as lines.

    Each file is small, so it is read whole and split into numbered lines on the executor that
    reads it; the id is the file stem and the set is the parent folder. The header is line 0 and
    is dropped, so ``line_no`` counts data lines from 1 in file order.
    """
    raw = (spark.read.text(paths, wholetext=True)
           .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path")))
    stem = F.regexp_extract("path", r"([^/]+)\.[^./]*$", 1)
    folder = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1)
    lines = (raw.select(stem.alias("record_id"), folder.alias("set_name"),
                        F.posexplode(F.split(F.regexp_replace("body", r"\r", ""), "\n"))
                        .alias("line_no", "line"))
             .filter((F.col("line_no") > 0) & (F.length("line") > 0)))
    fields = F.split("line", ",", 3)
    param = fields.getItem(1)
    return lines.select(
        "record_id", "set_name", F.col("line_no").cast("int").alias("line_no"),
        F.trim(fields.getItem(0)).alias("time_text"),
        F.when(param == "", F.lit(None)).otherwise(param).alias("parameter"),
        fields.getItem(2).try_cast("double").alias("value"))


def classify_lines(lines: DataFrame, quantum: float | None = None) -> DataFrame:
    """Add parsed time ``t`` (hours, optionally snapped to ``quantum``) and a ``status`` per line.

    status: ``marker`` for the RecordID line, ``empty`` for an empty or missing name, ``known``
    for one of the 41 variable names (exact match, case and blanks matter), else ``unknown``.
    """
    p = F.col("parameter")
    status = (F.when(p == RECORD_ID_PARAMETER, F.lit("marker"))
              .when(p.isNull() | (p == ""), F.lit("empty"))
              .when(p.isin(RECORD_VARIABLES), F.lit("known"))
              .otherwise(F.lit("unknown")))
    t = timeparse.quantize(timeparse.clock_to_hours("time_text"), quantum)
    return lines.withColumn("t", t).withColumn("status", status)


def record_observations(lines: DataFrame, quantum: float | None = None) -> DataFrame:
    """Merged observations ``record_id, t, variable, value, n_lines`` from record-file lines.

    Marker, empty and unknown names are skipped; exact copies of a line (same record and line
    number) count once; readings of one variable at one (snapped) time are averaged. A -1
    placeholder is kept as an ordinary reading.
    """
    known = (lines.filter(F.col("parameter").isin(RECORD_VARIABLES))
             .select("record_id", "line_no",
                     timeparse.quantize(timeparse.clock_to_hours("time_text"), quantum).alias("t"),
                     F.col("parameter").alias("variable"), "value"))
    return merge_readings(known, OBSERVATION_KEY, line_cols=["line_no"], n_rows=lines.count())


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines whose name is not in the vocabulary: ``record_id, line_no, parameter`` (once each)."""
    return (classify_lines(lines)
            .filter(F.col("status") == "unknown")
            .select("record_id", "line_no", "parameter")
            .dropDuplicates(["record_id", "line_no"]))
