"""Compute line weights for files with multi-line quoted fields.

Whether a line starts inside quotes depends on every preceding line, and the quote state resets
when a record is complete, so counting quotes is not enough. Parsing is modeled as a finite-state
machine whose state is ``2 * (delimiters seen in this record) + (1 if inside quotes)``. Each chunk
of lines is reduced to a transition table from entry state to exit state, the tables are composed in a
tree, and the actual entry states are propagated back down. No group holds more than ``FAN_IN`` lines
or tables. Only three numbers per line are shuffled, and consecutive complete lines count as one transition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.catalog import Feed
from tallydock.functions.sql import let_sql
from tallydock.operators.cells import has_odd_quotes, line_weight

FAN_IN = 1024

# Adjacent complete lines with balanced quotes can be merged into one step: outside quotes each ends a
# record, and inside quotes their weights simply accumulate.
_STEPS = """aggregate(slice(lines, 2, size(lines)), slice(lines, 1, 1), (steps, line) -> if(
    line.plain AND element_at(steps, -1).plain,
    array_append(slice(steps, 1, size(steps) - 1), struct(
        line.position AS position, line.weight AS weight,
        line.weight_inside + element_at(steps, -1).weight_inside AS weight_inside, 0 AS flips, true AS plain)),
    array_append(steps, line)))"""


def lines_inside_quotes(
    lines: DataFrame, feeds: Sequence[Feed], last_position: int
) -> DataFrame:
    """Return ``load_id``, ``position`` and the corrected weight, ``weight_inside``, of lines that start inside quotes.

    ``lines`` must contain complete loads, with ``load_id``, ``position`` (from 0 to at most ``last_position``),
    ``feed_id``, ``line``, its ``weight`` outside quotes and the ``target`` weight of a record.
    """
    toggles_quote = has_odd_quotes("line", feeds)
    line_stats = F.struct(
        "position",
        "weight",
        line_weight("line", feeds, inside_quotes=True).alias("weight_inside"),
        toggles_quote.cast("int").alias("flips"),
        (~toggles_quote & (F.col("weight") >= F.col("target"))).alias("plain"),
    )
    by_node = lines.groupBy(
        "load_id", "target", F.expr(f"position div {FAN_IN}").alias("node")
    )
    chunks = by_node.agg(F.sort_array(F.collect_list(line_stats)).alias("lines"))
    if last_position < FAN_IN:
        chunks_with_state = chunks.withColumn("state", F.lit(0))
    else:
        exit_state = (
            f"aggregate(merged, entry, (state, line) -> {_next_state('state')})"
        )
        exits_sql = let_sql(
            f"transform(sequence(0, 2 * target - 1), entry -> {exit_state})",
            merged=_STEPS,
        )
        states = _entry_states(
            chunks.selectExpr("load_id", "node", f"{exits_sql} AS exits"),
            last_position // FAN_IN,
        )
        chunks_with_state = chunks.join(states, ["load_id", "node"])

    quoted_lines_sql = f"""aggregate(
        lines,
        struct(state AS state, slice(lines, 1, 0) AS inside),
        (seen, line) -> struct(
            {_next_state("seen.state")} AS state,
            if(seen.state % 2 = 1, array_append(seen.inside, line), seen.inside) AS inside)).inside"""
    quoted_chunks = chunks_with_state.where(
        "state % 2 = 1 OR array_contains(lines.flips, 1)"
    )
    return quoted_chunks.selectExpr("load_id", f"inline({quoted_lines_sql})").select(
        "load_id", "position", "weight_inside"
    )


def _next_state(state: str) -> str:
    """Return SQL for the state after reading ``line`` in ``state``."""
    delimiter_count = f"(shiftright({state}, 1) + if({state} % 2 = 1, line.weight_inside, line.weight))"
    return f"if({delimiter_count} >= target, 0, 2 * {delimiter_count} + ({state} + line.flips) % 2)"


def _entry_states(tables: DataFrame, last_node: int) -> DataFrame:
    """Compute the entry ``state`` of each ``node`` in a load from the transition tables in ``exits``."""
    parents = tables.groupBy(
        "load_id", F.expr(f"node div {FAN_IN}").alias("parent")
    ).agg(F.expr("sort_array(collect_list(struct(node, exits))) AS children"))
    if last_node < FAN_IN:
        parents_with_state = parents.withColumn("state", F.lit(0))
    else:
        exit_state = "aggregate(children, entry, (state, child) -> child.exits[state])"
        exits_sql = f"transform(children[0].exits, (_, entry) -> {exit_state}) AS exits"
        states = _entry_states(
            parents.selectExpr("load_id", "parent AS node", exits_sql),
            last_node // FAN_IN,
        )
        parents_with_state = parents.join(
            states.withColumnRenamed("node", "parent"), ["load_id", "parent"]
        )
    path_sql = "aggregate(children, array(state), (path, child) -> array_append(path, child.exits[element_at(path, -1)]))"
    child_states = parents_with_state.selectExpr(
        "load_id", f"inline(arrays_zip(children.node, {path_sql})) AS (node, state)"
    )
    return child_states.where("node IS NOT NULL")
