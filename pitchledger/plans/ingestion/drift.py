"""Inventory the JSON paths and value types in raw feed documents to detect schema drift."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline

from pitchledger.functions import envelope

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def value_counts(text: Column | str) -> Column:
    """Count the values per path and JSON type in ``text``, which must be a valid JSON object.

    Uses a Python UDF because Spark SQL cannot traverse arbitrarily nested JSON in one pass.
    """

    def count_paths(payload: bytes) -> list[tuple[str, str, int]]:
        totals = Counter()
        root, _ = json.JSONDecoder().raw_decode(
            payload.decode(errors="replace").lstrip()
        )
        stack = [(key, [value]) for key, value in root.items()]
        while stack:
            path, values = stack.pop()
            # JSON allows unpaired surrogates. Replace them with "?" to match Spark's parser.
            path = path.encode(errors="replace").decode()
            type_counts = Counter(map(type, values))
            for value_type, count in type_counts.items():
                totals[path, _JSON_TYPES[value_type]] += count
            if list in type_counts:
                elements = [
                    item for value in values if type(value) is list for item in value
                ]
                stack.append((f"{path}[]", elements))
            if dict in type_counts:
                objects = [value for value in values if type(value) is dict]
                for key in set().union(*objects):
                    stack.append(
                        (f"{path}.{key}", [obj[key] for obj in objects if key in obj])
                    )
        return [(*path_and_type, count) for path_and_type, count in totals.items()]

    @arrow_udf("array<struct<path: string, json_type: string, values: bigint>>")
    def count_values(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            {"path": pa.string(), "json_type": pa.string(), "values": pa.int64()}
        )
        return pa.array(
            [count_paths(text.as_buffer().to_pybytes()) for text in texts],
            pa.list_(entry_type),
        )

    return count_values(text)


def build_json_path_inventory(raw_df: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last landing times per dataset, path and JSON type."""
    return (
        raw_df.select("*", envelope.parse_document("raw_data"))
        .filter(envelope.is_json_object())
        .select("dataset", "landed_at", inline(value_counts("raw_data")))
        .groupBy("dataset", "path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            F.count("*").alias("document_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
