"""Drop lines that repeat across the pages of a site, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.session import stored

#: Patterns for reading a page's lines: what is never shown, tags that end a line, and all other tags.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|title|template|noscript)\b.*?</\1\s*>"
LINE_TAGS = (r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header"
             r"|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>")
OTHER_TAGS = r"<[a-zA-Z/!?][^>]*>"


def without_site_lines(pages: DataFrame, most: float = 0.1, least_pages: int = 5) -> DataFrame:
    """Drop the lines of each page that stand on more than a share `most` of its site's pages.

    `pages` needs ``page_id, site, text``; other columns are ignored. Returns one row per row of `pages`:
    ``page_id, site, text`` (the remaining lines, joined by line feeds), ``n_lines`` and ``n_dropped``.

    A line is compared without white space at its ends, and blank lines are left out. It counts once per page.
    On fewer than `least_pages` pages, a small number is soon a large share. There a line is dropped only if it
    stands on at least two pages and on more than half of the site's pages, as a small site's menu does. Pages
    without a site are counted together, but since they need not belong together, their lines are only dropped
    from `least_pages` pages on. Null and empty texts have no lines. Repeated rows count as separate pages.

    Counts per site and line are summed before they are shuffled, so neither a large site nor a frequent line
    gathers in one task. A site has few lines to drop: at most its mean number of lines per page divided by
    `most`. They are joined to its pages as one list.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(line)), lambda line: line != "")
    pages = stored(pages.select("page_id", "site", lines.alias("lines")), "page-lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    on_pages = (pages.select("site", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
                .groupBy("site", "line").agg(F.count("*").alias("n")).where("n > 1 or n >= " + str(least_pages)))
    of = totals.withColumnRenamed("site", "of")
    share = F.when(F.col("n") >= least_pages, most).when(F.col("of").isNotNull(), max(most, 0.5))
    repeated = (on_pages.join(of, F.col("site").eqNullSafe(F.col("of"))).where(F.col("n") > share * F.col("pages"))
                .groupBy("of").agg(F.collect_list("line").alias("repeated")))
    kept = F.filter("lines", lambda line: ~F.array_contains("repeated", F.xxhash64(line)))
    return (pages.join(stored(repeated, "site-lines"), F.col("site").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(kept))
            .select("page_id", "site", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped")))


def page_lines(html: Column) -> Column:
    """The shown text of a page, with a line for each block."""
    text = F.regexp_replace(html, r"\s+", " ")
    for pattern, mark in ((HIDDEN, " "), (LINE_TAGS, "\n"), (OTHER_TAGS, "")):
        text = F.regexp_replace(text, pattern, mark)
    return text


def page_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages without the lines that their hosts repeat."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return without_site_lines(pages.select("page_id", host.alias("site"), page_lines(F.col("html")).alias("text")))
