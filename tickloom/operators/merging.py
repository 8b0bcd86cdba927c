"""Upsert logic, independent of the table's storage format."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

OUTCOMES = ("inserted", "updated", "unchanged")


def resolve_upserts(
    source: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    tracked_columns: Collection[str],
    update_columns: Collection[str] | None = None,
    update_condition: str = "true",
) -> DataFrame:
    """Return the post-upsert row for each key in ``source``.

    A matched row's ``update_columns`` (all by default) are overwritten if ``update_condition``, a SQL predicate on
    ``old`` and ``new``, is true. ``outcome`` reports the effect on ``tracked_columns``, using null-safe equality.
    ``dirty`` flags rows that are new or changed in any column. Columns found only in ``source`` pass through.
    """
    value_columns = [name for name in target.columns if name not in key_columns]
    passthrough_columns = [name for name in source.columns if name not in value_columns]
    struct_sql = f"struct({', '.join(value_columns)})"

    def merged_column_sql(name: str) -> str:
        overwrite = (
            update_condition
            if update_columns is None or name in update_columns
            else "false"
        )
        return f"IF(old IS NULL OR ({overwrite}), new.{name}, old.{name}) AS {name}"

    def any_changed_sql(names: Iterable[str]) -> str:
        return " OR ".join(f"NOT {name} <=> old.{name}" for name in names)

    return (
        source.selectExpr(*passthrough_columns, f"{struct_sql} AS new")
        .join(
            target.selectExpr(*key_columns, f"{struct_sql} AS old"),
            list(key_columns),
            "left",
        )
        .selectExpr(*passthrough_columns, "old", *map(merged_column_sql, value_columns))
        .selectExpr(
            *source.columns,
            f"""CASE
              WHEN old IS NULL THEN 'inserted'
              WHEN {any_changed_sql(name for name in value_columns if name in tracked_columns)} THEN 'updated'
              ELSE 'unchanged'
            END AS outcome""",
            f"old IS NULL OR {any_changed_sql(value_columns)} AS dirty",
        )
    )
