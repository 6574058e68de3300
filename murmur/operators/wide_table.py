"""The whole topic as one wide table whose columns are the fields its messages turn out to have.

Field names and kinds are found by an aggregation over all messages; the driver receives one
row per field. A column is named like its field, with characters other than letters, digits
and ``_`` replaced and a number added where two fields would share a name (Spark does not
tell upper from lower case); the column's metadata hold the field's own name and kind. Text,
truth values and whole numbers get columns of their type, everything else stays a variant,
so no value is changed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from murmur.functions.messages import json_kind, object_fields, strict_json, with_parsed

#: Column types for fields whose values all have one type.
PLAIN_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "BIGINT": "bigint"}
_ROW = "_fields"


def _value(field: Column) -> Column:
    """A field's value with JSON null as null."""
    return F.when(~F.is_variant_null(field), field)


def field_kinds(fields: DataFrame) -> DataFrame:
    """``field``, its ``kind`` and its column ``type``, from rows of top-level fields as maps."""
    values = fields.select(F.explode(_ROW).alias("field", "v")).withColumn("v", _value(F.col("v")))
    kind = F.when(F.col("v").isNotNull(), json_kind("v"))
    kinds = values.groupBy("field").agg(F.collect_set(kind).alias("kinds"), F.collect_set(F.schema_of_variant("v")).alias("types"))
    count = F.size("kinds")
    return kinds.select(
        "field",
        F.when(count == 0, "null").when(count == 1, F.element_at("kinds", 1)).otherwise("mixed").alias("kind"),
        F.when(F.size("types") == 1, F.element_at("types", 1)).alias("type"),
    )


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field, distinct also without regard to case."""
    names: dict[str, str] = {}
    taken: set[str] = set()
    for field in fields:
        plain = name = re.sub(r"\W", "_", field) or "_"
        number = 2
        while name.lower() in taken:
            name, number = f"{plain}_{number}", number + 1
        taken.add(name.lower())
        names[field] = name
    return names


def land_wide_table(messages: DataFrame, path: str) -> DataFrame:
    """Write one row per message (``value``) to ``path`` as Parquet, and read the table back.

    Messages that are not JSON objects have null in every column. Where no message has a
    field, nothing is written and the result has neither columns nor rows.
    """
    spark = messages.sparkSession
    parsed = with_parsed(messages.select("value"), "_v", strict_json("value"))
    fields = with_parsed(parsed.select("_v"), _ROW, object_fields("_v")).select(_ROW)
    found = field_kinds(fields).orderBy("field").collect()
    if not found:  # a table needs a column
        return fields.select().limit(0)
    names = column_names([r.field for r in found])

    def column(field: str, kind: str, type_name: str | None) -> Column:
        value = _value(F.element_at(_ROW, F.lit(field)))
        value = value.cast(PLAIN_TYPES[type_name]) if type_name in PLAIN_TYPES else value
        return value.alias(names[field], metadata={"field": field, "kind": kind})

    fields.select(*[column(*r) for r in found]).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def describe_wide_table(table: DataFrame) -> DataFrame:
    """One row per column: ``field``, the JSON ``type`` of its values, and how many rows are ``filled`` and ``empty``."""
    columns: list[StructField] = table.schema.fields
    if not columns:
        return table.sparkSession.createDataFrame([], "field string, type string, filled long, empty long")
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c.name).alias(f"_{i}") for i, c in enumerate(columns)])
    rows = [
        F.struct(
            F.lit(c.metadata["field"]).alias("field"),
            F.lit(c.metadata["kind"]).alias("type"),
            F.col(f"_{i}").alias("filled"),
            (F.col("_rows") - F.col(f"_{i}")).alias("empty"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows)))
