"""Validation of declared types and constraints, which file-based tables do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickloom.plans.skew import join_lookup
from tickloom.schemas import TableSpec

RULES = ("primary_key", "unique", "not_null", "foreign_key", "length")


def with_rejection_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``refusal`` column with the row's rejection reason, or null if the row is valid for the table.

    Values may be rounded to their column's scale, but strings are never truncated and numbers are never clamped.
    """
    input_types = dict(df.dtypes)
    overflow_conditions = [
        f"({name} IS NOT NULL AND try_cast({name} AS {sql_type}) IS NULL)"
        for name, sql_type in spec.columns.items()
        if input_types[name] != sql_type
    ]
    return df.selectExpr(
        "*",
        f"""CASE
          WHEN {_missing_required_sql(spec)} THEN 'missing_value'
          WHEN {_too_long_sql(spec)} THEN 'too_long'
          WHEN {_any_of_sql(overflow_conditions)} THEN 'out_of_range'
        END AS refusal""",
    )


def cast_to_schema(
    df: DataFrame, types: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Cast rows that passed ``with_rejection_reason`` to the given types. Missing columns are filled with null."""
    columns = set(df.columns)
    casts = (
        f"try_cast({name if name in columns else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in types.items()
    )
    return df.selectExpr(*casts, *passthrough_columns)


def count_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count violating rows per table and rule, reporting 0 where a rule does not apply.

    ``tables`` must include every parent table referenced by a foreign key.
    """
    counts = []
    for spec, df in tables.items():
        checks = [_count_row_violations(df, spec)]
        if spec.unique:
            key_counts = (
                df.dropna(subset=list(spec.unique)).groupBy(*spec.unique).count()
            )
            checks.append(key_counts.selectExpr("sum(count - 1) AS unique"))
        if fk := spec.foreign_key:
            fk_counts = (
                df.filter(f"{fk.column} IS NOT NULL")
                .groupBy(col(fk.column).alias("id"))
                .count()
            )
            checks.append(
                fk_counts.join(tables[fk.parent], "id", "left_anti").selectExpr(
                    "sum(count) AS foreign_key"
                )
            )
        counts += [check.withColumn("table_name", lit(spec.name)) for check in checks]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            counts,
        )
        .groupBy("table_name")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("rows_checked", *RULES)
            )
        )
        .unpivot(["table_name", "rows_checked"], list(RULES), "rule_name", "violations")
        .select("table_name", "rule_name", "rows_checked", "violations")
    )


def with_load_outcome(
    export: DataFrame, spec: TableSpec, existing: DataFrame, parents: DataFrame | None
) -> DataFrame:
    """Add the load ``outcome`` to each row exported from an application table.

    The outcome is 'too_long', 'missing_parent', 'duplicate' or 'loaded'. On a unique key conflict, the existing
    row takes precedence, then the lowest id. A row whose id already exists counts as loaded.
    """
    flagged = export.join(existing.selectExpr("id", "true AS is_stored"), "id", "left")
    orphan_condition = "false"
    if fk := spec.foreign_key:
        parent_keys = parents.selectExpr(f"id AS {fk.column}", "true AS has_parent")
        flagged = join_lookup(flagged, parent_keys, [fk.column], "left")
        orphan_condition = f"{fk.column} IS NOT NULL AND has_parent IS NULL"
    classified = flagged.selectExpr(
        *export.columns,
        f"""CASE
          WHEN is_stored THEN 'loaded'
          WHEN {_too_long_sql(spec)} THEN 'too_long'
          WHEN {orphan_condition} THEN 'missing_parent'
          WHEN {_any_of_sql([f"{name} IS NULL" for name in spec.unique]) if spec.unique else "true"} THEN 'loaded'
        END AS outcome""",
    )
    if not spec.unique:
        return classified
    # Join the accepted rows back by id, so a heavily duplicated unique key never becomes a hot join key.
    candidates = (
        classified.filter("outcome IS NULL")
        .groupBy(*spec.unique)
        .agg(expr("min(id) AS id"))
    )
    accepted_ids = candidates.join(existing, list(spec.unique), "left_anti").selectExpr(
        "id", "'loaded' AS won"
    )
    resolved = classified.join(accepted_ids, "id", "left")
    return resolved.selectExpr(
        *export.columns, "coalesce(outcome, won, 'duplicate') AS outcome"
    )


def _count_row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count primary key, not-null and length violations in one pass, reporting 0 for the other rules."""
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in spec.primary_key)
    return (
        df.groupBy(*spec.primary_key)
        .agg(
            expr("count(*) AS copies"),
            expr(f"count_if({_missing_required_sql(spec)}) AS incomplete"),
            expr(f"count_if({_too_long_sql(spec)}) AS too_long"),
        )
        .selectExpr(
            "sum(copies) AS rows_checked",
            f"sum(copies - 1) FILTER (WHERE {has_key}) AS primary_key",
            "0L AS unique",
            "sum(incomplete) AS not_null",
            "0L AS foreign_key",
            "sum(too_long) AS length",
        )
    )


def _missing_required_sql(spec: TableSpec) -> str:
    return _any_of_sql([f"{name} IS NULL" for name in (*spec.key, *spec.required)])


def _too_long_sql(spec: TableSpec) -> str:
    return _any_of_sql(
        [f"char_length({name}) > {limit}" for name, limit in spec.max_length.items()]
    )


def _any_of_sql(conditions: Sequence[str]) -> str:
    return " OR ".join(conditions) or "false"
