"""Publish typed copies of source tables, so readers don't have to cast string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import cached
from lakemirror.functions.casts import parse_text
from lakemirror.functions.routing import is_table
from lakemirror.lake.entries import PK, TABLE_SHARD, resolve_stored_names
from lakemirror.lake.manifest import TableEdit, TableLayout
from lakemirror.lake.naming import relative_table_path
from lakemirror.lake.store import Snapshot
from lakemirror.operators.changes import extract_changes, live_rows
from lakemirror.operators.envelopes import data_messages, prefilter_messages
from lakemirror.operators.schemas import collect_declared_types
from lakemirror.settings import DEFAULT_KEY_COLUMN, TableSettings

TYPED_TABLES_DIR = "_typed"


def publish_typed_table(
    snapshot: Snapshot,
    messages: DataFrame,
    db: str,
    tb: str,
    key_column: str = DEFAULT_KEY_COLUMN,
) -> TableEdit:
    """Overwrite ``_typed/<db>/<tb>`` with the live rows, cast to the types the messages declare.

    The key is also kept as a string in ``PK``, because its cast can fail like any other column's.
    """
    envelopes = data_messages(
        prefilter_messages(messages, [tb]), images=True, dictionaries=True
    )
    with cached(envelopes.filter(is_table(db, tb)).drop("payload")) as envelopes:
        types = {
            name: dtype
            for name, dtype, _ in collect_declared_types(envelopes).get((db, tb), ())
        }
        typed_cols = [
            parse_text(F.col("image")[name], types[name]).alias(stored_name)
            for name, stored_name in resolve_stored_names(types).items()
        ]
        live_df = live_rows(
            extract_changes(envelopes, TableSettings({f"{db}.{tb}": key_column}))
        )
        target = snapshot.table(f"{TYPED_TABLES_DIR}/{relative_table_path(db, tb)}")
        # Reset the schema: all files are overwritten, so column types may change between runs.
        target = target.with_layout(TableLayout(partition_by=(TABLE_SHARD,)))
        return target.overwrite(
            live_df.select(F.col("pk").alias(PK), *typed_cols, TABLE_SHARD)
        )
