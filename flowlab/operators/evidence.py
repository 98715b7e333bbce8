"""Capture integrity: checksum lists, blob hashes and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import strip_space


def checksum_lines(checksums: DataFrame) -> DataFrame:
    """(line_id, hash, path, name) from '<hash><space(s) or ' *'><path>' lines; blank lines ignored."""
    text = strip_space(F.col("line"))
    tokens = F.split(text, r"\s+")
    path = F.regexp_replace(F.element_at(tokens, -1), r"^\*", "")
    return (checksums.where(text != "")
            .select("line_id", F.lower(F.element_at(tokens, 1)).alias("hash"), path.alias("path"))
            .withColumn("name", F.element_at(F.split("path", "/"), -1)))


def blob_hashes(blobs: DataFrame) -> DataFrame:
    """(blob_path, bytes, sha256) of every stored capture; hashing runs where the blob is read."""
    return blobs.select("blob_path", F.length("content").cast("bigint").alias("bytes"),
                        F.sha2("content", 256).alias("sha256"))


def audit(listed: DataFrame, hashes: DataFrame) -> DataFrame:
    """Listed entries against stored files by base name: ok, mismatch, missing; unlisted files too."""
    files = hashes.select(F.element_at(F.split("blob_path", "/"), -1).alias("name"), F.col("sha256").alias("actual_hash"))
    entries = listed.select("name", F.col("hash").alias("listed_hash"))
    joined = entries.join(files, "name", "left")
    status = (F.when(F.col("actual_hash").isNull(), F.lit("missing"))
              .when(F.col("actual_hash") != F.col("listed_hash"), F.lit("mismatch")).otherwise(F.lit("ok")))
    listed_rows = joined.select("name", "listed_hash", "actual_hash", status.alias("status"))
    unlisted = (files.join(entries.select("name"), "name", "left_anti")
                .select("name", F.lit(None).cast("string").alias("listed_hash"), "actual_hash",
                        F.lit("unlisted").alias("status")))
    rows = listed_rows.unionByName(unlisted)
    # One flag for the whole audit, attached to every row as a scalar subquery.
    all_ok = rows.agg(F.coalesce(F.bool_and(F.col("status") == "ok"), F.lit(True)))
    return rows.withColumn("ok", all_ok.scalar())


class ChecksumError(RuntimeError):
    pass


def require_all_ok(audited: DataFrame) -> DataFrame:
    """Fail the run when any entry is missing, mismatched or unlisted; returns the audit otherwise."""
    bad = audited.where(F.col("status") != "ok").select("name", "status").limit(20).collect()
    if bad:
        raise ChecksumError("capture checksum audit failed: " + ", ".join(f"{r['name']}={r['status']}" for r in bad))
    return audited
