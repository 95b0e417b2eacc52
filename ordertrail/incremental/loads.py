"""Append, merge and cursor-based strategies for loading a change feed into a table."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordertrail.functions.dates import timestamp_literal
from ordertrail.operators.versions import get_latest_versions, get_superseding_versions
from ordertrail.session import materialize, scratch_scope
from ordertrail.sinks.table import Table
from ordertrail.sources.cursor import Cursor


def filter_arrived_before(feed: DataFrame, cutoff: str) -> DataFrame:
    """Return the feed rows that arrived before `cutoff`."""
    return feed.filter(col("arrived_at") < timestamp_literal(cutoff))


def split_by_arrival(feed: DataFrame, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split the feed by arrival time into batches before, between and after the boundaries."""
    arrived_at = col("arrived_at")
    before_cutoffs = [
        lit(False),
        *(arrived_at < timestamp_literal(cutoff) for cutoff in boundaries),
        lit(True),
    ]
    return [
        feed.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def append_load(target: Table, rows: DataFrame, load_number: int) -> None:
    """Append all rows tagged with `load_number`. Replaying a committed load is a no-op."""
    tagged_rows = rows.select(lit(load_number).alias("load_number"), "*")
    target.append(tagged_rows, load_id=f"load-{load_number}")


@scratch_scope()
def merge_load(
    target: Table, rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> None:
    """Upsert entire rows by key, unless the stored version is the same or newer.

    The result is unaffected by load order, duplicate rows or replayed loads. Only changed rows
    are written.
    """
    batch = materialize(rows)
    existing = target.lookup(batch, key, schema_if_missing=rows.schema).select(
        *key, *version
    )
    changed = get_superseding_versions(batch, existing, key, version)
    target.upsert(changed.drop("previous"), key)


def read_cursor(target: Table, initial: Cursor) -> Cursor:
    """Return the cursor last committed by `load_from_cursor`, falling back to `initial`."""
    return replace(
        initial, last_value=target.snapshot().notes.get("cursor", initial.last_value)
    )


def load_from_cursor(
    target: Table,
    source: DataFrame,
    cursor: Cursor,
    key: Sequence[str],
    merge: bool = False,
) -> None:
    """Load the source rows at or beyond the stored cursor, tagged with the next `run_number`.

    Rows are appended, or upserted by key if `merge` is set. The window includes the stored cursor
    value, since more rows may have arrived with that value; those already loaded are deduplicated
    by `key`. Rows that arrive behind the cursor or have a null cursor value are never read. The new
    cursor is committed atomically with the rows, so a restart causes no data loss or duplicates.
    """
    is_forward = cursor.direction == "forward"
    cursor_col = col(cursor.field)
    if merge and not is_forward:
        raise ValueError(
            "Merging along a backward cursor would put older versions over newer ones"
        )
    state = target.snapshot().notes
    cursor = read_cursor(target, cursor)
    new_state = {"runs": state.get("runs", 0) + 1}

    window_rows = source.filter(cursor.window())
    watermark = window_rows.agg(
        (F.max if is_forward else F.min)(cursor_col).cast("string")
    ).first()[0]
    if watermark is None:
        batch = source.limit(0)
    else:
        new_state["cursor"], bound = watermark, cursor.literal(watermark)
        # A live source may gain rows past the watermark during this run; defer them to the next.
        batch = window_rows.filter(
            cursor_col <= bound if is_forward else cursor_col >= bound
        )

    dedup_keys = [*key, cursor.field]
    batch = (
        get_latest_versions(batch, key, [cursor.field])
        if merge
        else batch.dropDuplicates(dedup_keys)
    )
    if "cursor" in state:
        boundary_rows = target.read().filter(
            cursor_col == cursor.literal(cursor.last_value)
        )
        batch = batch.join(boundary_rows, dedup_keys, "left_anti")

    rows = batch.select(*source.columns, lit(new_state["runs"]).alias("run_number"))
    if merge:
        target.upsert(rows, key, notes=new_state)
    else:
        target.append(rows, notes=new_state)
