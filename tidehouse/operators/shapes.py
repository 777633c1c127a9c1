"""Field profiling for schemaless JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.documents import elements, get_variant_map
from tidehouse.functions.json_numbers import contains_long_number
from tidehouse.storage.scratch import materialize

# Maps the first two letters of a variant's Spark type to its JSON type. Other types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "OB": "object",
    "AR": "array",
}


def _object_fields(node: Column | None, prefix: Column) -> Column:
    """Return the `field_path` and `json_type` of each field in a JSON object."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )

    def describe_field(entry: Column) -> Column:
        mapped_type = F.try_element_at(
            type_map, F.schema_of_variant(entry["value"]).substr(1, 2)
        )
        is_number = (mapped_type == "string") & contains_long_number(
            entry["value"].cast("string")
        )
        return F.struct(
            F.concat(prefix, entry["key"]).alias("field_path"),
            F.coalesce(F.when(~is_number, mapped_type), F.lit("number")).alias(
                "json_type"
            ),
        )

    return F.coalesce(
        F.transform(F.map_entries(get_variant_map("", node)), describe_field), F.array()
    )


def _nested_fields(key: Column, value: Column) -> Column:
    element_fields = F.transform(
        elements("", node=value),
        lambda element: _object_fields(element, F.concat(key, F.lit("[]."))),
    )
    return F.coalesce(
        F.flatten(element_fields), _object_fields(value, F.concat(key, F.lit(".")))
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Count documents per `field_path` and `json_type`, with their first and last arrival times.

    Paths cover top-level keys, the keys of their object values (`k.c`), and the keys of objects
    in their array values (`k[].c`). Documents are pre-aggregated by schema, since there are few
    distinct schemas.
    """
    nested_fields = F.flatten(
        F.map_values(F.transform_values(get_variant_map(""), _nested_fields))
    )
    doc_schema = F.array_union(_object_fields(None, F.lit("")), nested_fields)
    schema_counts = materialize(
        messages.filter(F.col("doc").isNotNull())
        .groupBy(doc_schema.alias("shape"))
        .agg(
            F.count("*").alias("logs"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return (
        schema_counts.select("*", F.inline("shape"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("logs").alias("logs"),
            (F.sum("logs") / schema_counts.agg(F.sum("logs")).scalar()).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
