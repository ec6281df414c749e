"""Deduplication and dead-letter handling for feed messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import first_per_key
from starloom.schemas import Table
from starloom.sinks.warehouse import StagedWrite, Warehouse


def get_latest_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest message per key, skipping keys that contain a null. Ties go to the highest ``msg_id``."""
    return first_per_key(
        messages.dropna(subset=list(keys)),
        keys,
        [F.desc("recorded_at"), F.desc("msg_id")],
    )


def get_dead_letter_table(feed: Table) -> Table:
    """Return the dead-letter table for feed messages that can't be merged."""
    return Table(f"{feed.name}_set_aside", feed.columns)


def stage_keyless(
    warehouse: Warehouse, feed: Table, messages: DataFrame, keys: Sequence[str]
) -> StagedWrite:
    """Stage messages with a null key column for the dead-letter table. Redelivered messages are stored only once."""
    dead_letter_table = get_dead_letter_table(feed)
    null_key_messages = messages.filter(
        " OR ".join(f"{key} IS NULL" for key in keys)
    ).distinct()
    return warehouse.stage_append(
        dead_letter_table,
        null_key_messages.join(
            warehouse.read(dead_letter_table).select("msg_id"), "msg_id", "anti"
        ),
    )
