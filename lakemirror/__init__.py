"""Replicate sharded MySQL tables to Parquet lake tables from a change data capture (CDC) topic."""

from lakemirror.lake.mirror import Mirror, read_table
from lakemirror.settings import SyncOptions, TableSettings
from lakemirror.sources.archive import ArchiveTopic
from lakemirror.sources.topic import EARLIEST, LATEST, FileTopic, KafkaTopic
from lakemirror.streaming.follow import Follower
from lakemirror.streaming.sync import Sync

__version__ = "0.1.0"

__all__ = [
    "EARLIEST",
    "LATEST",
    "ArchiveTopic",
    "FileTopic",
    "Follower",
    "KafkaTopic",
    "Mirror",
    "Sync",
    "SyncOptions",
    "TableSettings",
    "read_table",
]
