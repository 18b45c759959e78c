"""Data checks that return failure counts.

Row-level checks on one table (not NULL, accepted values, ranges, column
order, derived-column consistency) are fused into a single aggregate pass;
uniqueness and foreign-key checks need their own grouping or anti-join.
Every check yields rows of (table_name, check_name, column_name, failures).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures"]


@dataclass(frozen=True)
class RowCheck:
    """A check that fails row by row: ``fails`` is a SQL predicate, true for an offending row.

    Checks are SQL text so that a table's whole set of checks becomes one
    aggregate and one ``stack`` built in a couple of calls, however many
    checks there are.  ``shows`` names the columns that explain a failure, by
    default the checked one.
    """

    name: str
    column: str | None
    fails: str
    shows: tuple[str, ...] = ()


def sql_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def row_checks(table: str, df: DataFrame, checks: list[RowCheck]) -> DataFrame | None:
    """Count the offending rows of every check in one scan of ``df``."""
    if not checks:
        return None
    counts = df.selectExpr(*[f"count_if(coalesce({c.fails}, false)) AS c{i}" for i, c in enumerate(checks)])
    triples = ", ".join(
        f"{sql_literal(c.name)}, {sql_literal(c.column) if c.column else 'CAST(NULL AS STRING)'}, CAST(c{i} AS BIGINT)"
        for i, c in enumerate(checks))
    return counts.selectExpr(
        f"{sql_literal(table)} AS table_name",
        f"stack({len(checks)}, {triples}) AS (check_name, column_name, failures)")


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, f"{ident(column)} IS NULL")


def accepted_values(column: str, values: list) -> RowCheck:
    """NULL passes; any other value outside ``values`` fails, so without accepted values all of them do."""
    outside = f" AND {ident(column)} NOT IN ({', '.join(map(sql_literal, values))})" if values else ""
    return RowCheck("accepted_values", column, f"{ident(column)} IS NOT NULL{outside}")


def in_range(name: str, column: str, lo=None, hi=None) -> RowCheck:
    """Inclusive bounds; NULL passes."""
    tests = []
    if lo is not None:
        tests.append(f"{ident(column)} < {sql_literal(lo)}")
    if hi is not None:
        tests.append(f"{ident(column)} > {sql_literal(hi)}")
    return RowCheck(name, column, " OR ".join(tests) or "false")


def unique(table: str, df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once (one failure per such value)."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
        F.lit(column).alias("column_name"), "failures")


def grain(table: str, df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Composite-key groups (NULLs grouped together) with more than one row."""
    dup = df.groupBy(*columns).count().where("count > 1")
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
        F.lit(",".join(columns)).alias("column_name"), "failures")


def _foreign_keys(children: list[tuple[str, DataFrame, str]], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """(table_name, column_name, value) of every foreign key that is not NULL, on request with its row's key."""
    return reduce(DataFrame.unionByName, [
        df.where(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), *([row_key(keys[table])] if keys else []))
        for table, df, column in children])


def _missing_values(parent: DataFrame, parent_column: str, children: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, column_name, value, n): the foreign keys that match no parent key, with their rows.

    The keys of all children are counted first, so the join sees each value once, however many rows hold it.
    """
    counted = _foreign_keys(children).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).cast("string").alias("_parent_key"))
    return counted.join(keys, F.col("value") == F.col("_parent_key"), "left_anti")


def orphans(parent: DataFrame, parent_column: str, children: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Foreign keys that match no parent key, for several children of one parent at once.

    ``children`` are (table name, table, column).  One parent costs one join however many tables point at it.
    Returns one row per child: (table_name, column_name, orphans, distinct_orphans), zero counts included.
    """
    found = _missing_values(parent, parent_column, children).groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("orphans"),
        F.count(F.lit(1)).cast("long").alias("distinct_orphans"))
    pairs = ", ".join(f"{sql_literal(t)}, {sql_literal(c)}" for t, _, c in children)
    listed = parent.sparkSession.range(1).selectExpr(
        f"stack({len(children)}, {pairs}) AS (table_name, column_name)", "0L AS orphans", "0L AS distinct_orphans")
    return listed.unionByName(found).groupBy("table_name", "column_name").agg(
        F.sum("orphans").cast("long").alias("orphans"), F.sum("distinct_orphans").cast("long").alias("distinct_orphans"))


def relationships(parent: DataFrame, parent_column: str, children: list[tuple[str, DataFrame, str]]) -> DataFrame:
    return orphans(parent, parent_column, children).select(
        "table_name", F.lit("relationships").alias("check_name"), "column_name", F.col("orphans").alias("failures"))


def union_reports(parts: list[DataFrame | None]) -> DataFrame:
    kept = [p.select(*REPORT_COLUMNS) for p in parts if p is not None]
    return reduce(DataFrame.union, kept)


# -- the rows behind the counts: (table_name, check_name, column_name, row_key, observed) ------------

def row_key(columns: list[str]) -> Column:
    """A row's key as text, several columns joined by '|'; NULL if one of them is."""
    texts = [F.col(c).cast("string") for c in columns]
    joined = texts[0] if len(texts) == 1 else F.concat(*[part for t in texts for part in (F.lit("|"), t)][1:])
    return joined.alias("row_key")


def failing_rows(table: str, df: DataFrame, key: list[str], checks: list[RowCheck]) -> DataFrame:
    """One row per check and row of ``df`` that breaks it, in one scan."""
    broken = [F.when(F.expr(f"coalesce({c.fails}, false)"), F.struct(
        F.lit(c.name).alias("check_name"), F.lit(c.column).alias("column_name"),
        F.to_json(F.struct(*(c.shows or (c.column,))), {"ignoreNullFields": "false"}).alias("observed"))) for c in checks]
    found = df.select(row_key(key), F.explode(F.array_compact(F.array(*broken))).alias("check"))
    return found.select(F.lit(table).alias("table_name"), "check.check_name", "check.column_name", "row_key",
                        "check.observed")


def repeated_keys(table: str, df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per value of ``columns`` that more than one row holds."""
    return df.groupBy(*columns).count().where("count > 1").select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.lit(",".join(columns)).alias("column_name"),
        row_key(columns), F.format_string("%d rows", "count").alias("observed"))


def orphan_rows(parent: DataFrame, parent_column: str, children: list[tuple[str, DataFrame, str]],
                keys: dict[str, list[str]]) -> DataFrame:
    """One row per child row whose foreign key matches no parent key; ``keys`` gives the key columns of each table."""
    missing = _missing_values(parent, parent_column, children).drop("n")
    rows = _foreign_keys(children, keys).join(missing, ["table_name", "column_name", "value"], "left_semi")
    return rows.select("table_name", F.concat(F.lit("orphan_"), "column_name").alias("check_name"), "column_name",
                       "row_key", F.col("value").alias("observed"))
