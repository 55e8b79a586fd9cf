"""Rebuilding the final messages of conversations from a log of events, in built-in expressions.

An event is ``(conv_id, seq, turn, kind, role, text)``, and concerns the message at ``turn``:

- ``message``, ``edit`` and ``regenerate`` start its text anew, with the event's;
- ``delta`` appends a streamed part to it;
- ``delete`` removes it, until another event starts it anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from strongroom.operators.skew import build_hot_key_predicate, join_dimension

_IS_RESET_EVENT = "kind IN ('message', 'edit', 'regenerate', 'delete')"
# Log order: by sequence number, a start before a delta, and else by content.
_EVENT_SORT_KEY = "struct(seq, kind = 'delta' AS is_delta, kind, text, role)"


def _fold_events(events: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Sort each partition by turn and sequence, and join each last start with the deltas after it.

    The window runs from a message's newest event back, so it needs no look ahead.
    """
    newer = f"PARTITION BY conv_id, turn ORDER BY {_EVENT_SORT_KEY} DESC"
    marked = events.repartition(*partition).selectExpr(
        "*",
        f"count_if({_IS_RESET_EVENT}) OVER ({newer} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        " AS newer_starts",
        f"lag({_EVENT_SORT_KEY}) OVER ({newer}) <=> {_EVENT_SORT_KEY} AS is_repeat",
    )
    return (
        marked.filter("newer_starts = 0 AND NOT is_repeat")
        .groupBy("conv_id", "turn")
        .agg(expr(f"sort_array(collect_list({_EVENT_SORT_KEY})) AS parts"))
        .filter("parts[0].kind != 'delete'")
        .selectExpr(
            "conv_id",
            "turn",
            "get(array_compact(parts.role), 0) AS role",
            "array_join(parts.text, '') AS text",
        )
    )


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """The distinct events from each message's last start on, found without gathering a message."""
    keyed = events.withColumn("message", struct("conv_id", "turn"))
    starts = (
        keyed.filter(_IS_RESET_EVENT)
        .groupBy("message")
        .agg(F.max("seq").alias("last_start"))
    )
    current = join_dimension(keyed, starts, "message").filter(
        "last_start IS NULL OR seq >= last_start"
    )
    return current.select(events.columns).distinct()


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Fold the log into one row ``(conv_id, turn, role, text)`` per message that is not deleted.

    The log is partitioned by conversation, which is also what rendering needs. A conversation with
    too many events for one task first loses those that are superseded, and is folded turn by turn.

    The role is the first that the events of the final text name. A null text is empty, a null
    ``seq`` comes first, and null is a ``conv_id`` or ``turn`` like any other. Events of a null or
    unknown kind are ignored, and deltas that nothing started still make a message. A repeated event
    counts once. Other columns are ignored, and an empty log gives no rows.
    """
    log = events.selectExpr(
        "conv_id",
        "seq",
        "turn",
        "kind",
        "STRING(role) AS role",
        "nvl(STRING(text), '') AS text",
    ).filter(f"kind = 'delta' OR {_IS_RESET_EVENT}")
    is_hot = build_hot_key_predicate(log, ["conv_id"])
    if is_hot is None:
        return _fold_events(log, ["conv_id"])
    crowded = _fold_events(
        _drop_superseded_events(log.filter(is_hot)), ["conv_id", "turn"]
    )
    return _fold_events(log.filter(f"NOT {is_hot}"), ["conv_id"]).union(crowded)
