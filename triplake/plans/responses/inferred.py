"""Load product records into a table using schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import parse_json, struct, to_json, try_variant_get, when

from triplake.sources.json_files import read_record_arrays
from triplake.storage.tables import Table

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][+-]?\d+)?"


def load_record_arrays(path: str, target: Table) -> None:
    """Create or replace a table from JSON array files, including every field found in the data."""
    target.replace(read_record_arrays(target.spark, path))


def select_standard_fields(df: DataFrame) -> DataFrame:
    """Select the standard product fields and cast them to fixed types, regardless of source type.

    Missing fields are null. Numeric fields accept quoted or unquoted numbers and are null for any
    other value.
    """

    def extract_field(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("product", f"$.{path}", data_type)

    def extract_number(
        path: str, pattern: str = _NUMBER_PATTERN, data_type: str = "double"
    ) -> Column:
        text = extract_field(path, "string")
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

    columns = {
        "id": extract_number("id", _INTEGER_PATTERN, "bigint"),
        "title": extract_field("title", "string"),
        "category": extract_field("category", "string"),
        "price": extract_number("price"),
        "stock": extract_number("stock", _INTEGER_PATTERN, "bigint"),
        "tags": extract_field("tags", "array<string>"),
        "brand": extract_field("brand", "string"),
        "width": extract_number("dimensions.width"),
        "height": extract_number("dimensions.height"),
        "accessory_brand": extract_field("accessory.brand", "string"),
        "accessory_price": extract_number("accessory.price"),
    }
    products = df.select(parse_json(to_json(struct("*"))).alias("product"))
    return products.select(*(expr.alias(name) for name, expr in columns.items()))
