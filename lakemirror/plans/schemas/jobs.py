"""Jobs for schema inference, schema drift detection and publishing typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemirror.functions.casts import cast_columns
from lakemirror.lake.publish import publish_typed_table
from lakemirror.operators import schemas
from lakemirror.operators.envelopes import LOGICAL_TABLE, data_messages
from lakemirror.plans.common import new_lake
from lakemirror.sources.capture import Capture
from lakemirror.sources.catalog import resolve_catalog_types

ORDER_TYPES = {
    "id": "bigint",
    "amount": "decimal(12,2)",
    "item_count": "int",
    "is_gift": "int",
    "created_at": "timestamp_ntz",
    "paid_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PROBES = ("ops", "device_probe")
# Columns that readers of the published probe table expect, even if no message contains them yet.
PROBE_READER_SCHEMA = """
    pk string, id decimal(20,0), online boolean, armed boolean, muted int, slot int, beats bigint,
    serial bigint, ticks decimal(20,0), heat double, drift float, gain double, plain decimal(38,18),
    whole decimal(10,0), rate decimal(10,2), mass decimal(8,3), huge decimal(38,30), built date,
    wake string, seen_at timestamp_ntz, made string, modes string, spec string, note string,
    mac binary, dump binary, spot string"""


def _read_typed_envelopes(
    spark: SparkSession, data_dir: str, images: bool = False
) -> DataFrame:
    return data_messages(
        Capture(spark, data_dir).messages(), dictionaries=True, images=images
    )


def schema_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the Spark column types of each logical table from the messages' type metadata."""
    columns = schemas.get_latest_column_types(_read_typed_envelopes(spark, data_dir))
    return columns.select(
        *LOGICAL_TABLE, "col_name", "mysql_type", "jdbc_type", "spark_type"
    )


def source_schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the Spark column types of each physical table from the source catalog."""
    return resolve_catalog_types(Capture(spark, data_dir).catalog())


def schema_union_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of columns needed to write each table, shard and operation."""
    return schemas.get_columns_per_group(_read_typed_envelopes(spark, data_dir))


def type_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each MySQL type string in use into its name, precision, scale and signedness."""
    catalog = Capture(spark, data_dir).catalog()
    return schemas.parse_mysql_types(_read_typed_envelopes(spark, data_dir), catalog)


def string_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each row image onto its table's all-string schema, with the shard value last."""
    return schemas.project_to_strings(
        _read_typed_envelopes(spark, data_dir, images=True)
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would be lost by casting string columns to their source types."""
    return schemas.count_cast_failures(
        _read_typed_envelopes(spark, data_dir, images=True)
    )


def schema_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added, dropped or changed type, based on the data messages."""
    return schemas.detect_schema_changes(_read_typed_envelopes(spark, data_dir))


def schema_drift_vs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the latest messages and the source catalog."""
    catalog = Capture(spark, data_dir).catalog()
    return schemas.detect_catalog_drift(_read_typed_envelopes(spark, data_dir), catalog)


def shard_schema_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between the physical shards of a logical table."""
    return schemas.find_shard_schema_mismatches(_read_typed_envelopes(spark, data_dir))


def typed_order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order table's numeric and timestamp strings; invalid values become null."""
    return cast_columns(Capture(spark, data_dir).stored_orders(), ORDER_TYPES)


def typed_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device probe table, which covers the most types, using its messages' schema."""
    lake = new_lake(spark)
    edit = publish_typed_table(
        lake.snapshot(), Capture(spark, data_dir).messages(), *PROBES
    )
    published = lake.commit([edit]).table(edit.table).read()
    published = published.drop("pk").withColumnRenamed("_pk", "pk")
    expected_schema = StructType.fromDDL(PROBE_READER_SCHEMA)
    missing_fields = [
        field for field in expected_schema if field.name not in published.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return published.withColumns(null_columns).select(*expected_schema.names)
