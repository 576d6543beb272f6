"""Data quality and drift checks to run before loading a roster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.accounts.view import lookup_stored_rows
from tallyhouse.functions.cleansing import parse_field
from tallyhouse.functions.measures import as_text
from tallyhouse.functions.sql_text import literals
from tallyhouse.operators.merge import first_per_key
from tallyhouse.plans.parallelism import broadcast_if_small, union_all
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.roster.cells import LAYOUT, POSITIONS, bare_cell, typed_rows
from tallyhouse.schema import ACCOUNT_TABLES, ACCOUNT_VIEW, TEXT, Field
from tallyhouse.sources.parts import id_range_start
from tallyhouse.sources.store import Tables

_CELL_CLASSES = ("blank", "unreadable", "cut", "good")


def cell_quality(rows: DataFrame) -> DataFrame:
    """Count the blank, unparseable, over-length and valid cells at each loaded column position."""
    positions_expr = f"explode(array{literals(POSITIONS.values())}) AS position"
    # Positions with the same check share one CASE branch to keep the expression short.
    positions_by_check: dict[str, list[int]] = {}
    for name, position in POSITIONS.items():
        positions_by_check.setdefault(
            _classify_cell_sql(ACCOUNT_VIEW.field(name)), []
        ).append(position)
    branches = " ".join(
        f"WHEN position IN {literals(pos)} THEN {check}"
        for check, pos in positions_by_check.items()
    )

    classified_df = (
        rows.selectExpr("cells", positions_expr)
        .selectExpr("position", f"{bare_cell('get(cells, position)')} AS text")
        .selectExpr(
            "position",
            f"CASE WHEN coalesce(text, '') = '' THEN 'blank' {branches} END AS class",
        )
    )
    # Ensure every position appears in the output, even if the roster is empty.
    spine_df = rows.sparkSession.sql(f"SELECT {positions_expr}")
    count_exprs = (
        expr(f"count_if(class = '{name}') AS {name}_cells") for name in _CELL_CLASSES
    )
    return (
        union_all([classified_df, spine_df])
        .groupBy("position")
        .agg(expr(f"array{literals(LAYOUT)}[position] AS field"), *count_exprs)
    )


def _classify_cell_sql(field: Field) -> str:
    if field.type == TEXT:
        return f"IF(length(text) > {field.limit}, 'cut', 'good')"
    return f"IF({parse_field('text', field)} IS NULL, 'unreadable', 'good')"


def drift(tables: Tables, rows: DataFrame) -> DataFrame:
    """Return stored values that differ from the roster, which a load would silently leave unchanged.

    Only the first roster row per ID is compared. Tables with no row for that ID are skipped.
    """
    accounts_df = typed_rows(rows, "row_no").filter("user_id IS NOT NULL")
    deduped_df, metrics = stage_with_metrics(
        first_per_key(accounts_df, ["user_id"], "row_no"),
        rows="count(*)",
        ranges=f"collect_set({id_range_start()})",
    )
    ids_df = broadcast_if_small(deduped_df.select("user_id"), metrics["rows"])
    joined_df = deduped_df.join(
        lookup_stored_rows(tables, ids_df, ranges=metrics["ranges"]), "user_id"
    )
    diff_exprs = []
    for table in ACCOUNT_TABLES:
        for field in table.value_fields:
            stored_col = f"{table.name}.{field.name}"
            roster_col = field.name
            diff_struct = f"""named_struct('field', '{field.name}',
                'stored_value', {as_text(stored_col, field.type)}, 'roster_value', {as_text(roster_col, field.type)})"""
            is_mismatch = f"{table.name} IS NOT NULL AND {stored_col} IS DISTINCT FROM {roster_col}"
            diff_exprs.append(f"IF({is_mismatch}, {diff_struct}, NULL)")
    return joined_df.selectExpr(
        "user_id", f"inline(array_compact(array({', '.join(diff_exprs)})))"
    )
