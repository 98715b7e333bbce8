"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Name every linked id's component by the smallest id in it.

    `links` has one row per link between the ids in columns `left` and `right`; repeated links, links to
    oneself and links with a null end do no harm. Returns ``id, component``, with no row for unlinked ids.

    Each pass takes the smallest name among an id's neighbours and then that name's own name, so names
    travel in leaps. Names only ever get smaller, so an unchanged sum shows that the work is done.
    """
    links = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    ends = F.array(*[_edge(F.col(a), F.col(b)) for a, b in ((left, right), (right, left), (left, left), (right, right))])
    edges = stored(links.select(F.explode(ends).alias("e")).select("e.id", "e.next").distinct(), "edges")
    names = stored(edges.groupBy("id").agg(F.min("next").alias("component")), "components")
    total = None
    while True:
        now = names.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return names
        total = now
        near = (edges.join(names.withColumnRenamed("id", "next"), "next")
                .groupBy("id").agg(F.min("component").alias("near")))
        leap = names.select(F.col("id").alias("near"), "component")
        names = stored(near.join(leap, "near").select("id", "component"), "components")


def _edge(a: Column, b: Column) -> Column:
    return F.struct(a.alias("id"), b.alias("next"))
