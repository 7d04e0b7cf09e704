"""Schema inference and evolution for the landing table.

Rows retain their raw line, and the current inferred schema is applied on read. New fields therefore
need no migration, and type changes do not lose earlier values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.json_text import (
    parse_fields,
    get_json_type,
    parse_marked_fields,
    unmark_field_name,
)

LINEAGE_COLUMNS = ("file_name", "line_no", "file_time")
SCALAR_TYPES = ("long", "double", "boolean")


def profile_field_types(parsed: DataFrame) -> DataFrame:
    """Compute the value count and first-seen time per field and JSON type (``kind``).

    Results from separate batches can be merged.
    """
    return (
        parsed.filter(F.isnotnull("event"))
        .select(
            "file_time",
            F.explode(parse_marked_fields(F.col("line_text"))).alias(
                "field_name", "value"
            ),
        )
        .groupBy("field_name", get_json_type(F.col("value")).alias("kind"))
        .agg(
            F.count("value").alias("value_count"),
            F.min("file_time").alias("first_seen"),
        )
        .withColumn("field_name", unmark_field_name(F.col("field_name")))
    )


def evolve_landing_schema(type_profiles: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all observed values of each field. Conflicts resolve to string."""
    inferred_type = (
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(F.bool_and(F.col("kind").isin("long", "double")), "double")
        .otherwise("string")
    )
    return type_profiles.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("value_count").alias("value_count"),
        F.min("first_seen").alias("first_seen"),
    )


def landing_columns(
    landing_rows: DataFrame, schema: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Return ``_file_name``, ``_line_no``, ``_file_time`` and a ``_fields`` map of all values for each JSON object.

    Each of the requested ``fields`` found in ``schema`` also gets a typed column, which is null in rows that predate
    the field. Objects and arrays remain JSON strings. Spark column names are case-insensitive, so a later field that
    differs only in case gets a trailing underscore.
    """
    requested_schema = schema.filter(
        F.lower("field_name").isin([name.lower() for name in fields])
    )
    known_fields = requested_schema.orderBy("first_seen", "field_name").collect()
    columns = {
        f"_{name}": F.col(name).alias(f"_{name}")
        for name in (*LINEAGE_COLUMNS, "fields")
    }
    for field in known_fields:
        name = field.field_name
        while name.lower() in columns:
            name += "_"
        data_type = (
            field.inferred_type if field.inferred_type in SCALAR_TYPES else "string"
        )
        columns[name.lower()] = (
            F.col("fields")[field.field_name].try_cast(data_type).alias(name)
        )
    json_objects = landing_rows.filter(F.isnotnull("event")).withColumn(
        "fields", parse_fields(F.col("line_text"))
    )
    return json_objects.select(*columns.values())
