"""Load the application's users, alert preferences and watchlists."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickloom.operators.constraints import with_load_outcome
from tickloom.plans.parallel import run_concurrently
from tickloom.plans.reuse import materialize
from tickloom.schemas import APP_TABLES, USERS, TableSpec
from tickloom.sources.warehouse import Warehouse


def init_app_tables(
    exports: Mapping[TableSpec, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Create the four tables if they are missing and load their exports, enforcing the declared constraints.

    Parent tables are loaded before child tables, so a rejection cascades to rows that reference the
    rejected row. Existing rows are left unchanged. Returns the ``outcome`` of every exported row.
    """

    def load_table(spec: TableSpec, parent_df: DataFrame | None) -> DataFrame:
        table = warehouse.table(spec).create()
        validated_df = materialize(
            with_load_outcome(exports[spec], spec, table.read(), parent_df)
        )
        table.upsert(validated_df.filter("outcome = 'loaded'"), "export", when="false")
        child_specs = [
            child
            for child in APP_TABLES
            if child.foreign_key and child.foreign_key.parent is spec
        ]
        child_outcomes = run_concurrently(
            warehouse.spark,
            [partial(load_table, child, table.read()) for child in child_specs],
        )
        return reduce(
            DataFrame.union,
            child_outcomes,
            validated_df.selectExpr(f"'{spec.name}' AS table_name", "id", "outcome"),
        )

    return load_table(USERS, None)
