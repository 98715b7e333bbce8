"""Flow cleaning: numeric coercion, all-null columns, empty rows, exact duplicates and consistency checks.

Coercion is one projection (no shuffle). Column-wide facts (which columns are
null everywhere) are a single aggregate over all measures at once, never one
job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import coerce_double, finite_or_null, parsed_double, raw_double
from flowlab.functions.flow_schema import (EXTRACTOR_LABEL, FILE_COLUMN, FLOW_IDENTITY, MEASURES, NUMERIC_MEASURES, RATE_TEXT,
                                           measures_of, types_of)


def clean_measure(flows: DataFrame, name: str) -> Column:
    """Clean double of one measure: guarded text parse, NaN/inf/overflow to null; null when the column is absent."""
    types = types_of(flows)
    if name not in types:
        return F.lit(None).cast("double")
    return coerce_double(F.col(name), types[name])


def raw_measure(flows: DataFrame, name: str) -> Column:
    types = types_of(flows)
    return raw_double(F.col(name), types[name])


def measure_values(flows: DataFrame) -> Column:
    """Clean doubles of all `MEASURES` as one array, in their order; null where a value or the whole column is missing.

    The values are those of `clean_measure`. One function over the array keeps the code that Spark generates small enough for
    the JVM to compile, which an expression for each of that many columns does not.
    """
    types = types_of(flows)
    parsed = [parsed_double(F.col(n), types[n]) if n in types else F.lit(None).cast("double") for n in MEASURES]
    return F.transform(F.array(*parsed), finite_or_null)


def measures_map(names: Sequence[str], value) -> Column:
    """map<string,double> from measure name to ``value(name)``, in the given order."""
    parts: list[Column] = []
    for n in names:
        parts += [F.lit(n), value(n)]
    if not parts:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*parts)


def with_clean_measures(flows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace every measure column by its clean double (in place, keeping all other columns)."""
    names = list(names) if names is not None else measures_of(flows)
    clean = {n: clean_measure(flows, n).alias(n) for n in names}
    cols = [clean.pop(c) if c in clean else F.col(c) for c in flows.columns]
    cols += list(clean.values())
    return flows.select(*cols)


def coerce_flow_numbers_of(flows: DataFrame) -> DataFrame:
    """Identity columns unchanged, every measure as a clean double in one map; the extractor label dropped."""
    names = measures_of(flows)
    return flows.select(FILE_COLUMN, *FLOW_IDENTITY,
                        measures_map(names, lambda n: clean_measure(flows, n)).alias("measures"))


def null_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One aggregate job: non-null count of every named column plus the row count, as (column_name, non_null, n_rows)."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(n)).alias(n) for n in names])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("non_null")) for n in names])
    return agg.select(F.explode(entries).alias("e"), F.col("_n").alias("n_rows")).select("e.*", "n_rows")


def all_null_columns_of(flows: DataFrame) -> DataFrame:
    """Measures that are null in every row after coercion, with the table's row count."""
    names = measures_of(flows)
    clean = flows.select(*[clean_measure(flows, n).alias(n) for n in names])
    return null_counts(clean, names).where(F.col("non_null") == 0).select("column_name", "n_rows")


def all_null(cols: Sequence[Column]) -> Column:
    return F.coalesce(*cols).isNull() if cols else F.lit(True)


def empty_flow_rows_of(flows: DataFrame) -> DataFrame:
    """Per file with at least one all-null row: such rows and all rows (repeats counted)."""
    names = measures_of(flows)
    empty = all_null([clean_measure(flows, n) for n in names])
    agg = flows.groupBy(FILE_COLUMN).agg(F.count(F.when(empty, 1)).alias("empty_rows"),
                                         F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.col("empty_rows") > 0)


def exact_duplicates_of(flows: DataFrame) -> DataFrame:
    """Distinct rows over all columns (null = null, NaN = NaN) with their copy count; values unchanged.

    Grouping on every column lets map-side partial aggregation collapse copies
    before the shuffle, so a large group of copies costs one row per task.
    """
    all_cols = flows.columns
    grouped = flows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    numeric = [c for c in NUMERIC_MEASURES if c in set(all_cols)]
    return grouped.select(FILE_COLUMN, *FLOW_IDENTITY, *RATE_TEXT, EXTRACTOR_LABEL,
                          measures_map(numeric, lambda n: raw_measure(flows, n)).alias("measures"), "copies")


# Arithmetic relations that hold between the extractor's measures, named by their left column.
# Each entry: (left column, right-hand expression builder, operand columns, divisor builder or None).
def _relations():
    c = F.col
    div = F.try_divide
    tf, tb, lf, lb, d = c("tot_fwd_pkts"), c("tot_bwd_pkts"), c("totlen_fwd_pkts"), c("totlen_bwd_pkts"), c("flow_duration")
    both = ["totlen_fwd_pkts", "totlen_bwd_pkts"]
    pk = ["tot_fwd_pkts", "tot_bwd_pkts"]
    return [
        ("flow_byts_s", div(lf + lb, d), [*both, "flow_duration"], d),
        ("flow_pkts_s", div(tf + tb, d), [*pk, "flow_duration"], d),
        ("fwd_pkts_s", div(tf, d), ["tot_fwd_pkts", "flow_duration"], d),
        ("bwd_pkts_s", div(tb, d), ["tot_bwd_pkts", "flow_duration"], d),
        ("fwd_pkt_len_mean", div(lf, tf), ["totlen_fwd_pkts", "tot_fwd_pkts"], tf),
        ("pkt_len_mean", div(lf + lb, tf + tb), [*both, *pk], tf + tb),
        ("pkt_len_var", c("pkt_len_std") * c("pkt_len_std"), ["pkt_len_std"], None),
        ("down_up_ratio", div(tb, tf), pk, tf),
        ("pkt_size_avg", c("pkt_len_mean"), ["pkt_len_mean"], None),
        ("fwd_seg_size_avg", c("fwd_pkt_len_mean"), ["fwd_pkt_len_mean"], None),
        ("subflow_fwd_pkts", tf, ["tot_fwd_pkts"], None),
        ("subflow_fwd_byts", lf, ["totlen_fwd_pkts"], None),
        ("flow_iat_mean", div(d, tf + tb - 1), ["flow_duration", *pk], tf + tb - 1),
        ("pkt_len_max", F.greatest(c("fwd_pkt_len_max"), c("bwd_pkt_len_max")), ["fwd_pkt_len_max", "bwd_pkt_len_max"], None),
    ]


RELATIVE_TOLERANCE = 1e-9


def consistency_of(flows: DataFrame) -> DataFrame:
    """Per relation: rows that can be checked and rows that break it beyond a 1e-9 relative difference."""
    relations = _relations()
    needed = sorted({r[0] for r in relations} | {o for r in relations for o in r[2]})
    clean = flows.select(*[clean_measure(flows, n).alias(n) for n in needed])
    aggs = []
    for left, right, operands, divisor in relations:
        ok = F.col(left).isNotNull()
        for o in operands:
            ok = ok & F.col(o).isNotNull()
        if divisor is not None:
            ok = ok & (divisor != 0)
        lhs, rhs = F.col(left), right
        differs = F.abs(lhs - rhs) > F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(lhs), F.abs(rhs))
        aggs += [F.count(F.when(ok, 1)).alias(f"c_{left}"), F.count(F.when(ok & differs, 1)).alias(f"f_{left}")]
    agg = clean.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(r[0]).alias("relation"), F.col(f"c_{r[0]}").alias("checked"),
                                 F.col(f"f_{r[0]}").alias("failed")) for r in relations])
    return agg.select(F.explode(entries).alias("e")).select("e.*")
