"""Readers and writers for JSON files: whole documents, record arrays and JSON Lines."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    parse_json,
    schema_of_variant_agg,
    shiftright,
    variant_get,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# At most 16,384 records per array.
_ARRAY_BITS = 14
# Matches inferred types that must be rewritten for table DDL. Quoted names are left unchanged.
_UNSUPPORTED_TYPE_PATTERN = re.compile(r"`[^`]*`|OBJECT<>?|\bVOID(?=[,>])")
_TYPE_REPLACEMENTS = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one per file, as ``path`` and unparsed ``body`` columns."""
    documents_df = spark.read.text(path, wholetext=True)
    return documents_df.select("_metadata.file_path", "value").toDF("path", "body")


def read_record_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain a JSON array of records, inferring the schema from all files.

    Lists become arrays, objects become structs, and fractional numbers become exact decimals.
    A mixed-type field becomes a variant, which, unlike a string, distinguishes ``7`` from ``"7"``.
    When field names differ only in case, those with uppercase letters get underscore suffixes.
    """
    record_col = explode(variant_get(parse_json("body"), "$", "array<variant>")).alias(
        "record"
    )
    records_df = (
        read_documents(spark, path).filter("trim(body) != ''").select(record_col)
    )
    variant_ddl = records_df.agg(schema_of_variant_agg("record")).first()[0]
    if not variant_ddl.startswith("OBJECT<") or variant_ddl == "OBJECT<>":
        return records_df
    schema = StructType.fromDDL(
        _UNSUPPORTED_TYPE_PATTERN.sub(
            lambda m: _TYPE_REPLACEMENTS.get(m[0], m[0]), variant_ddl
        )
    )
    typed_record = col("record").cast(schema).cast(_deduplicate_field_names(schema))
    return records_df.select(inline(array(typed_record)))


def write_record_arrays(records_df: DataFrame, path: str) -> None:
    """Write a column of JSON strings to a new directory, with one JSON array per file."""
    # Each file is parsed in full, so limit it to a bounded chunk of one partition's records.
    chunk_id = shiftright(monotonically_increasing_id(), _ARRAY_BITS).alias("lot")
    joined_records = array_join(collect_list("record"), ",")
    arrays_df = (
        records_df.toDF("record")
        .select("record", chunk_id)
        .groupBy("lot")
        .agg(joined_records.alias("items"))
    )
    arrays_df.select(format_string("[%s]", "items")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def write_records(df: DataFrame, fields: Mapping[str, Column], path: str) -> None:
    """Write records to a new directory as JSON Lines, which is splittable, unlike a JSON array.

    Each field is supplied as serialized JSON. Its type can therefore vary between records, as it
    does in the responses, and nulls and number formatting are preserved.
    """
    pairs = (
        concat(lit(f"{json.dumps(name)}:"), value) for name, value in fields.items()
    )
    record = concat(lit("{"), concat_ws(",", *pairs), lit("}"))
    df.select(record).write.text(path)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with a schema. A ``string`` column keeps non-string values as raw JSON."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_mapping: dict[str, str] = {}
    for name in sorted(data_type.names, reverse=True):
        unique_name = name
        while unique_name.lower() in map(str.lower, name_mapping.values()):
            unique_name += "_"
        name_mapping[name] = unique_name
    renamed_schema = StructType()
    for field in data_type:
        renamed_schema.add(
            name_mapping[field.name], _deduplicate_field_names(field.dataType)
        )
    return renamed_schema
