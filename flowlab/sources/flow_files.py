"""Flow files as the extractor writes them: a folder of CSV files, each with its own order of columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import coerce_texts, strip_space
from flowlab.functions.flow_schema import FILE_COLUMN, FLOW_IDENTITY, MEASURES, PORTS
from flowlab.operators.joins import join_dimension
from flowlab.session import stored
from flowlab.sources.tables import located

NAMES = [*FLOW_IDENTITY, *MEASURES]


class NoFlows(RuntimeError):
    """No file of a folder holds a flow."""


@dataclass(frozen=True)
class FlowFiles:
    """``flows``: a row per data line, with ``source_csv``, the identity columns and ``measures``.

    ``files``: a row per file, with ``source_csv``, how many ``flows`` it holds and which ``missing_columns`` it lacks.
    """

    flows: DataFrame
    files: DataFrame


def read_flow_files(spark: SparkSession, folder: str) -> FlowFiles:
    """Read all ``*.csv`` files of a folder; it is an error if none holds a flow.

    Columns are found by the file's own header, with white space around names ignored, so neither their order nor further
    columns matter. Missing ones are null. A file's first line is its header; where the same line occurs again, as in
    files put together from several, it is no flow either. Blank lines are skipped, and repeated lines stay. Empty text
    becomes null, ports become integers, and measures become clean numbers, as for stored flow tables. Values may be
    quoted, but may not hold line breaks, so large files are split over many tasks.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    files = files.select(F.col("_metadata.file_path").alias("path"), file_name.alias(FILE_COLUMN))
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder)
    lines = lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"))
    first = lines.where("at = 0").withColumn("line", F.monotonically_increasing_id())  # ids follow the lines of a part of a file
    first = first.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    headers = stored(files.join(first, "path", "left"), "flow-headers")

    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    values = lambda rows, line: rows.withColumn("row", F.from_csv(line, ", ".join(f"c{i} string" for i in range(width))))
    fields = F.array(*[F.col(f"row.c{i}") for i in range(width)])
    # stored, as each search for a name would otherwise strip all names of the file again
    headers = stored(values(headers, "header").withColumn("names", F.transform(fields, strip_space)).drop("row"), "flow-headers")
    headers = headers.withColumn("places", F.transform(F.lit(NAMES), lambda n: F.array_position("names", n).cast("int")))
    rows = join_dimension(lines.where(F.trim("value") != ""), headers.select("path", FILE_COLUMN, "header", "places"), "path")
    rows = values(rows.where(F.col("value") != F.col("header")), "value").select(FILE_COLUMN, "places", fields.alias("fields"))

    # One function over all columns keeps the generated code small enough to be compiled. Both uses of `fields` keep it a column of its own.
    found = F.transform("places", lambda place: F.when(place.between(1, F.size("fields")), F.get("fields", place - 1)))
    rows = rows.select(FILE_COLUMN, found.alias("texts"))

    def text(name: str) -> F.Column:
        value = F.col("texts")[NAMES.index(name)]
        return F.when(value != "", value)

    identity = [(strip_space(text(n)).try_cast("int") if n in PORTS else text(n)).alias(n) for n in FLOW_IDENTITY]
    measures = coerce_texts(F.slice("texts", len(FLOW_IDENTITY) + 1, len(MEASURES)))
    flows = rows.select(FILE_COLUMN, *identity, F.map_from_arrays(F.lit(MEASURES), measures).alias("measures"))
    if flows.isEmpty():
        raise NoFlows(f"no flow in any CSV file of {folder}")
    missing = F.array_except(F.lit(NAMES), F.coalesce("names", F.array().cast("array<string>")))
    counts = flows.groupBy(FILE_COLUMN).agg(F.count("*").alias("flows"))
    report = (headers.select(FILE_COLUMN, missing.alias("missing_columns")).join(counts, FILE_COLUMN, "left")
              .select(FILE_COLUMN, F.coalesce("flows", F.lit(0)).alias("flows"), "missing_columns"))
    root, store = located(spark, folder)  # Spark's readers pass over files without a byte
    empty = [(f.getPath().getName(), 0, NAMES) for f in store.listStatus(root) if not f.getLen() and f.getPath().getName().endswith(".csv")]
    return FlowFiles(flows, report.unionByName(spark.createDataFrame(empty, report.schema)))
