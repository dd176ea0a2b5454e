"""Commands that consume a topic: ``sync``, ``backfill`` and ``archive``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakemirror.commands.arguments import Arguments, BadArguments
from lakemirror.frames import observe_count
from lakemirror.lake.apply import create_missing_mirrors
from lakemirror.settings import (
    DEFAULT_KEY_RANGE_SIZE,
    DEFAULT_TRIGGER_SECONDS,
    SyncOptions,
    TableSettings,
)
from lakemirror.sources.archive import ArchiveTopic, write_archive
from lakemirror.sources.catalog import (
    CATALOG_SCHEMA,
    JdbcConnection,
    read_catalog,
    source_keys,
)
from lakemirror.sources.topic import (
    EARLIEST,
    LATEST,
    FileTopic,
    KafkaTopic,
    Position,
    Topic,
)
from lakemirror.streaming.sync import Sync

TABLE_SETTINGS_KEY = "tablePrimerKeys"
DEFAULT_MYSQL_PORT = 3306


def sync(spark: SparkSession, argument: str | None) -> dict:
    """Stream a topic into a lake until stopped, or until caught up if stopWhenCaughtUp is set."""
    args = parse_sync_arguments(argument)
    sync_job = build_sync(spark, args)
    trigger_seconds = args.count("triggerSeconds", DEFAULT_TRIGGER_SECONDS)
    sync_job.start(
        args.position("startingOffsets", LATEST),
        None if args.flag("stopWhenCaughtUp") else trigger_seconds,
        args.flag("logProgress"),
    ).awaitTermination()
    return {"version": sync_job.lake.snapshot().version}


def backfill(spark: SparkSession, argument: str | None) -> dict:
    """Apply a bounded offset range of a topic to a lake in one batch run."""
    args = parse_sync_arguments(argument)
    return {
        "version": build_sync(spark, args).backfill(*_parse_offset_range(args)).version
    }


def archive(spark: SparkSession, argument: str | None) -> dict:
    """Append a bounded offset range of a topic to a JSON Lines archive that sync can read later."""
    args = Arguments.parse(argument)
    messages_df, get_row_count = observe_count(
        _build_topic(args).read(spark, *_parse_offset_range(args))
    )
    write_archive(messages_df, args.required("targetPath"))
    return {"rows": get_row_count()}


def parse_sync_arguments(argument: str | None) -> Arguments:
    """Parse the JSON argument, falling back to the per-table settings map for unset fields."""
    args = Arguments.parse(argument)
    top_level_fields = {
        name: value for name, value in args.members.items() if value is not None
    }
    return Arguments(args.text_map(TABLE_SETTINGS_KEY) | top_level_fields)


def build_sync(spark: SparkSession, args: Arguments) -> Sync:
    """Build a ``Sync`` from the arguments. If a catalog is given, create its tables up front."""
    topic = _build_topic(args)
    lake = args.lake(spark)
    catalog_df = load_source_catalog(spark, args)
    options = build_sync_options(args, catalog_df)
    if catalog_df is not None:
        lake.write(
            lambda snapshot: create_missing_mirrors(snapshot, catalog_df, options)
        )
    return Sync(topic, lake, options, args.text("checkPointPath"))


def build_sync_options(
    args: Arguments, catalog_df: DataFrame | None = None
) -> SyncOptions:
    table_settings = TableSettings.parse(args.text_map(TABLE_SETTINGS_KEY))
    if catalog_df is not None:
        table_settings = replace(table_settings, source_keys=source_keys(catalog_df))
    range_size = args.count("keyRangeSize", DEFAULT_KEY_RANGE_SIZE)
    try:
        return SyncOptions(
            tables=table_settings,
            only_tables=args.tables("onlyTables"),
            soft_deletes=args.flag("softDeletes"),
            partial_images=args.flag("partialImages"),
            key_range_size=range_size if args.flag("keyRanges", default=True) else None,
            merge_database_shards=args.flag("mergeDatabaseShards"),
            keep_change_log=args.flag("keepChangeLog"),
            apply_key_changes=args.flag("applyKeyChanges"),
            apply_truncates=args.flag("applyTruncates"),
            tidy_every_batches=args.count("tidyEveryBatches"),
        )
    except ValueError as error:
        raise BadArguments(str(error)) from error


def load_source_catalog(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Load the source catalog from Parquet or over JDBC; return None if neither is configured."""
    if (path := args.text("catalogPath")) is not None:
        return spark.read.schema(CATALOG_SCHEMA).parquet(path)
    if not (server_config := args.text_map("catalogServer")):
        return None
    server_args = Arguments(server_config)
    connection_keys = ("host", "port", "user", "password", "driver")
    connection = JdbcConnection(
        server_args.required("host"),
        server_args.count("port", DEFAULT_MYSQL_PORT),
        server_args.required("user"),
        server_args.required("password"),
        server_args.text("driver"),
        {
            name: value
            for name, value in server_config.items()
            if name not in connection_keys
        },
    )
    return read_catalog(spark, connection)


def _parse_offset_range(args: Arguments) -> tuple[Position, Position]:
    return args.position("startingOffsets", EARLIEST), args.position(
        "endingOffsets", LATEST
    )


def _build_topic(args: Arguments) -> Topic:
    options = args.text_map("sourceOptions")
    if (path := args.text("topicPath")) is not None:
        return FileTopic(path, options)
    if (path := args.text("archivePath")) is not None:
        return ArchiveTopic(path, options)
    if (group_id := args.text("consumerGroupId")) is not None:
        options.setdefault("groupIdPrefix", group_id)
    bootstrap_servers = args.required("kafkaBootstrapServers")
    return KafkaTopic(bootstrap_servers, args.required("subscribeTopic"), options)
