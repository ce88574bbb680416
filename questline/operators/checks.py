"""Data-quality operators. Each returns violations; no rows (or zero counts) means pass.

Single-table checks share one aggregation pass per table; key and reference
checks aggregate to distinct values before any join, so a hot value reaches
the join as one pre-counted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns]))
    return row.select(stack.alias("_s")).select(
        F.lit(table).alias("table_name"), "_s.column_name", "_s.null_rows")


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once; keys with a NULL part never violate."""
    keys = list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[_as_text(k) for k in keys]).alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def values_outside(df: DataFrame, table: str, column: str, allowed: Sequence) -> DataFrame:
    """Non-NULL values outside ``allowed``: (table_name, column_name, bad_value, violating_rows)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(allowed))).groupBy(column).agg(
        F.count(F.lit(1)).alias("violating_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        _as_text(column).alias("bad_value"), "violating_rows")


def orphans(child: DataFrame, child_table: str, child_column: str, parent: DataFrame,
            parent_table: str, parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent row; the parent key need not be unique."""
    counted = child.where(F.col(child_column).isNotNull()).groupBy(F.col(child_column).alias("_v")).agg(
        F.count(F.lit(1)).alias("violating_rows"))
    keys = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    # An outer join, as in :func:`orphans_by_child`.
    missing = counted.join(keys, F.col("_v") == F.col("_p"), "left").where(F.col("_p").isNull())
    return missing.select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.col("_v").cast("string").alias("orphan_value"),
        "violating_rows")


def contract_report(df: DataFrame, table: str, ddl: str, key: str) -> DataFrame:
    """Compare a table with its declared columns and count NULL keys.

    ``missing_columns`` lists declared columns that are absent or of another
    type, in declared order; ``extra_columns`` columns present but undeclared.
    """
    declared = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_map = dict(actual)
    declared_names = {n for n, _ in declared}
    missing = [n for n, t in declared if actual_map.get(n) != t]
    extra = [n for n, _ in actual if n not in declared_names]
    nulls = df.agg(F.count_if(F.col(key).isNull()).alias("null_key_rows")) if key in actual_map \
        else df.agg(F.count(F.lit(1)).alias("null_key_rows"))
    return nulls.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(missing)).alias("missing_columns"),
        F.lit(",".join(extra)).alias("extra_columns"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        ((F.col("null_key_rows") == 0) & F.lit(not missing and not extra)).alias("passed"),
    )


class ContractViolation(ValueError):
    """A table does not match its declared columns or has NULL keys."""


def enforce_contract(df: DataFrame, table: str, ddl: str, key: str) -> None:
    """Raise :class:`ContractViolation` unless ``df`` passes its contract."""
    row = contract_report(df, table, ddl, key).first()
    if not row["passed"]:
        raise ContractViolation(
            f"{table}: missing={row['missing_columns']!r} extra={row['extra_columns']!r} "
            f"null_key_rows={row['null_key_rows']}")


def orphans_by_child(child: DataFrame, child_table: str,
                     checks: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Several reference checks of one child table in a single pass over it.

    ``checks`` holds (child column, parent frame, parent table, parent column).
    The child's referencing columns are unpivoted into (column, value) pairs and
    counted in one aggregation, then matched against all parents' keys at once.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(cc).alias("_col"), F.col(cc).cast("string").alias("_v")) for cc, _, _, _ in checks]))
    counted = child.select(pairs.alias("_p")).select("_p._col", "_p._v").where(F.col("_v").isNotNull()) \
        .groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("violating_rows"))
    keys = None
    for cc, parent, _, pc in checks:
        k = parent.select(F.lit(cc).alias("_kcol"), F.col(pc).cast("string").alias("_k")).where(F.col("_k").isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    # An outer join, since Spark may move an anti join ahead of the counting, where every row of the child takes part.
    missing = counted.join(keys, (F.col("_col") == F.col("_kcol")) & (F.col("_v") == F.col("_k")), "left") \
        .where(F.col("_k").isNull())
    parent_of = F.create_map(*[x for cc, _, pt, _ in checks for x in (F.lit(cc), F.lit(pt))])
    return missing.select(
        F.lit(child_table).alias("child_table"), F.col("_col").alias("child_column"),
        parent_of[F.col("_col")].alias("parent_table"), F.col("_v").alias("orphan_value"), "violating_rows")
