"""Labelling flows through the capture manifest, and manifest-versus-files checks.

Flows are large and skewed by file (one capture file may hold a large share of
all rows); captures are few. Joins therefore go from flows to a per-capture
dimension table that is broadcast behind a size check, so no flow row is
shuffled for labelling. File-level questions (which files match which
captures) are answered on the distinct file list, never on the flow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import stem_of_csv
from flowlab.functions.flow_schema import FILE_COLUMN, FLOW_IDENTITY, NUMERIC_MEASURES, RATE_TEXT
from flowlab.operators.flows import raw_measure
from flowlab.operators.joins import join_dimension
from flowlab.operators.truth import manifest_entries

MAX_ID_LENGTHS = 10_000

LABELLED_COLUMNS = [FILE_COLUMN, *FLOW_IDENTITY, *RATE_TEXT, "measures", "Label", "Attack_Type", "capture_id", "usage"]


def truth_dimension(truth: DataFrame) -> DataFrame:
    return truth.select("capture_id", F.col("label").alias("Label"), F.col("class").alias("Attack_Type"), "usage")


def raw_rows(flows: DataFrame) -> DataFrame:
    """Flow rows with file, identity columns, rate texts and a map of the raw measures (NaN and infinities kept).

    Join these rows rather than the flows themselves: with a column per measure, the code that Spark generates for a join is
    too large for the JVM to compile. One function over all measures keeps their code out of it.
    """
    numeric = [c for c in NUMERIC_MEASURES if c in set(flows.columns)]
    values = F.transform(F.array(*[raw_measure(flows, n) for n in numeric]).cast("array<double>"), lambda v: v)
    return flows.select(FILE_COLUMN, *FLOW_IDENTITY, *RATE_TEXT,
                        F.map_from_arrays(F.array(*[F.lit(n) for n in numeric]).cast("array<string>"), values).alias("measures"))


def label_by_stem(flows: DataFrame, truth: DataFrame) -> DataFrame:
    """Every flow row whose file stem equals a labelled capture id (case-sensitive), repeats kept."""
    keyed = raw_rows(flows).withColumn("capture_id", stem_of_csv(F.col(FILE_COLUMN)))
    return join_dimension(keyed, truth_dimension(truth), "capture_id", "inner").select(*LABELLED_COLUMNS)


def file_counts(flows: DataFrame) -> DataFrame:
    """Rows per file (map-side partial counts: a hot file costs one partial row per task)."""
    return flows.groupBy(FILE_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))


def unmatched_files_by_stem(flows: DataFrame, truth: DataFrame) -> DataFrame:
    """Files whose stem equals no labelled capture id, with their row counts (the reject list)."""
    counts = file_counts(flows).withColumn("capture_id", stem_of_csv(F.col(FILE_COLUMN)))
    return (counts.join(truth.select("capture_id"), "capture_id", "left_anti")
            .select(F.col(FILE_COLUMN).alias("file_name"), "n_rows"))


def substring_matches(files: DataFrame, truth: DataFrame) -> DataFrame:
    """(source_csv, capture_id) pairs where lower(capture id) is a substring of lower(file name).

    Instead of comparing every file with every capture, each file name is cut
    into its substrings of the lengths capture ids actually have, and those are
    equi-joined with the ids; the work grows with total file-name length, not
    with files x captures.
    """
    ids = truth.select("capture_id", F.lower("capture_id").alias("key"), F.length("capture_id").alias("len"))
    # Distinct id lengths are bounded by the longest id, so they are plan-time metadata.
    lengths = sorted(r["len"] for r in ids.select("len").distinct().limit(MAX_ID_LENGTHS + 1).collect())
    if len(lengths) > MAX_ID_LENGTHS:
        raise ValueError("too many distinct capture id lengths")
    if not lengths:
        return files.select(FILE_COLUMN, F.lit(None).cast("string").alias("capture_id")).limit(0)
    f = files.select(FILE_COLUMN, F.lower(FILE_COLUMN).alias("lname"))
    f = f.select(FILE_COLUMN, "lname", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("len"))
    f = f.where(F.col("len") <= F.length("lname"))
    cuts = (f.select(FILE_COLUMN, "lname", "len",
                     F.explode(F.sequence(F.lit(1), F.length("lname") - F.col("len") + 1)).alias("pos"))
            .select(FILE_COLUMN, F.substring(F.col("lname"), F.col("pos"), F.col("len")).alias("key")))
    return cuts.join(ids.select("key", "capture_id"), "key", "inner").select(FILE_COLUMN, "capture_id").distinct()


def label_by_substring(flows: DataFrame, truth: DataFrame):
    """Label files whose name contains exactly one labelled capture id; returns (labelled rows, rejects)."""
    files = flows.select(FILE_COLUMN).distinct()
    matches = substring_matches(files, truth)
    per_file = (files.join(matches, FILE_COLUMN, "left")
                .groupBy(FILE_COLUMN)
                .agg(F.count("capture_id").alias("n_matches"),
                     F.sort_array(F.collect_list("capture_id")).alias("matching_ids")))
    unique = per_file.where(F.col("n_matches") == 1).select(FILE_COLUMN, F.element_at("matching_ids", 1).alias("capture_id"))
    dim = join_dimension(unique, truth_dimension(truth), "capture_id")
    labelled = join_dimension(raw_rows(flows), dim, FILE_COLUMN, "inner").select(*LABELLED_COLUMNS)
    rejects = per_file.where(F.col("n_matches") != 1)
    return labelled, rejects


def manifest_missing(manifest: DataFrame, flows: DataFrame) -> DataFrame:
    """Manifest captures without a flow file of equal stem, and flow files whose stem is no capture id."""
    entries = manifest_entries(manifest)
    captures = entries.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_rows"))
    files = file_counts(flows).withColumn("stem", stem_of_csv(F.col(FILE_COLUMN)))
    missing_files = (captures.join(files.select(F.col("stem").alias("capture_id")), "capture_id", "left_anti")
                     .select(F.lit("manifest").alias("side"), F.col("capture_id").alias("name"), "n_rows"))
    orphan_files = (files.join(captures.select(F.col("capture_id").alias("stem")), "stem", "left_anti")
                    .select(F.lit("flows").alias("side"), F.col(FILE_COLUMN).alias("name"), "n_rows"))
    return missing_files.unionByName(orphan_files)


def cardinality_check(manifest: DataFrame, flows: DataFrame, expected: dict[str, tuple[int, str]],
                      prefix_expected: dict[str, tuple[int, str]]) -> DataFrame:
    """Per manifest: rows, distinct captures, captures with a flow file, expected count and status.

    ``expected`` maps exact manifest names to (count, severity);
    ``prefix_expected`` maps name prefixes to (count, severity).
    """
    entries = manifest_entries(manifest)
    stems = flows.select(stem_of_csv(F.col(FILE_COLUMN)).alias("capture_id")).distinct().withColumn("found", F.lit(True))
    per_capture = entries.select("manifest_name", "capture_id").distinct().join(stems, "capture_id", "left")
    found = per_capture.groupBy("manifest_name").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count("found").alias("n_found"))
    rows = entries.groupBy("manifest_name").agg(F.count(F.lit(1)).alias("n_rows"))
    exp, sev = None, None
    for name, (n, s) in expected.items():
        cond = F.col("manifest_name") == name
        exp = F.when(cond, F.lit(n)) if exp is None else exp.when(cond, F.lit(n))
        sev = F.when(cond, F.lit(s)) if sev is None else sev.when(cond, F.lit(s))
    for prefix, (n, s) in prefix_expected.items():
        cond = F.col("manifest_name").startswith(prefix)
        exp = F.when(cond, F.lit(n)) if exp is None else exp.when(cond, F.lit(n))
        sev = F.when(cond, F.lit(s)) if sev is None else sev.when(cond, F.lit(s))
    out = rows.join(found, "manifest_name", "left").select(
        "manifest_name", "n_rows", F.coalesce("n_captures", F.lit(0)).cast("bigint").alias("n_captures"),
        F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"),
        exp.cast("int").alias("expected"), sev.alias("_sev"))
    ok = F.col("expected").isNull() | ((F.col("n_captures") == F.col("expected")) & (F.col("n_found") == F.col("expected")))
    return out.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.col("_sev"))).drop("_sev")


def flow_counts_per_file_of(flows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all columns, and the capture id equal to its stem (or null).

    Distinct rows come from grouping on every column first (copies collapse
    map-side), then counting groups per file.
    """
    distinct = flows.groupBy(*flows.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_file = distinct.groupBy(FILE_COLUMN).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    ids = manifest_entries(manifest).select(F.col("capture_id").alias("_id")).distinct()
    keyed = per_file.withColumn("_stem", stem_of_csv(F.col(FILE_COLUMN)))
    out = keyed.join(ids, keyed["_stem"] == ids["_id"], "left")
    return out.select(FILE_COLUMN, F.col("n_rows").cast("bigint").alias("n_rows"), "n_distinct",
                      F.col("_id").alias("capture_id"))
