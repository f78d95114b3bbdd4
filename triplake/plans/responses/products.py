"""Extract product records from the ``products`` array in each catalogue response ``body``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    shiftright,
    signum,
    to_json,
    try_divide,
    try_sum,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from triplake.functions import json_values as J
from triplake.sources.json_files import read_records, write_records
from triplake.storage.scratch import materialize
from triplake.storage.tables import Table

MISSING_PLACEHOLDER = "N/A"
DEFAULT_FIELDS = ("brand", "price")

# Sum prices as decimals so that the mean does not depend on row order.
PRICE_DECIMAL_TYPE = "decimal(38,18)"
_MAX_EXACT_MEAN = 1e15


def explode_products(
    pages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode pages into one row per product, with its ``item_index`` and fields in ``product``.

    Null, truncated or unexpectedly structured bodies produce no rows. Supports streaming input.
    """
    product = J.object_members(col("item")).alias("product")
    return _explode_items(pages, passthrough_cols).select(
        *passthrough_cols, "item_index", product
    )


def records(pages: DataFrame) -> DataFrame:
    """Serialize each product as a compact JSON string."""
    return _explode_items(pages, ()).select(J.as_json(col("item")).alias("record"))


def _explode_items(pages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    items = J.array_elements(J.get_member(J.parse_object(col("body")), "products"))
    exploded = pages.select(
        *passthrough_cols, posexplode(items).alias("item_index", "item")
    )
    return exploded.filter(J.json_type(col("item")) == "object")


def field(name: str) -> Column:
    """Return a top-level product field as a tagged value.

    Missing fields default to ``N/A``; explicit nulls are preserved.
    """
    return J.get_member(col("product"), name, MISSING_PLACEHOLDER)


def export_product_fields(
    pages: DataFrame, fields: Sequence[str], output_dir: str
) -> DataFrame:
    """Export the given product fields as JSON to a new directory and read them back as strings.

    Each record also includes ``page_id`` and ``item_index`` for lineage.
    """
    products = explode_products(pages, ["page_id"])
    lineage_schema = products.select("page_id", "item_index").schema
    lineage_cols = {name: col(name).cast("string") for name in lineage_schema.names}
    write_records(products, {**lineage_cols, **_fields_as_json(fields)}, output_dir)
    schema = StructType(
        [*lineage_schema, *(StructField(name, StringType()) for name in fields)]
    )
    return read_records(pages.sparkSession, output_dir, schema)


def write_mean_prices(
    pages: DataFrame,
    output_dir: str,
    target: Table,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Export product fields as JSON to a new directory and compute mean prices per brand from it.

    Prices that are not JSON numbers are ignored. Overwrites ``target`` and returns its rows in
    descending order of mean price.
    """
    if not set(DEFAULT_FIELDS) <= set(fields):
        raise ValueError(
            f"mean prices need the fields {DEFAULT_FIELDS}, but {fields} are kept"
        )
    write_records(explode_products(pages), _fields_as_json(fields), output_dir)

    products = read_records(
        pages.sparkSession, output_dir, "brand string, price variant"
    )
    is_number = schema_of_variant("price").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    prices = products.select("brand", when(is_number, to_json("price")).alias("price"))
    target.replace(
        prices.groupBy("brand").agg(_mean_to_cents(col("price")).alias("avg_price"))
    )
    return target.read().orderBy(desc_nulls_last("avg_price"), "brand")


def compute_price_statistics(pages: DataFrame) -> DataFrame:
    """Compute product count, numeric price count and min, max and mean price per brand."""
    prices = explode_products(pages).select(
        J.as_text(field("brand")).alias("brand"),
        J.as_number(field("price"), "string").alias("price"),
    )
    price = col("price")
    exact_mean = try_divide(_exact_sum(price).cast("double"), count(price))
    return prices.groupBy("brand").agg(
        count("*").alias("products"),
        count(price).alias("priced"),
        F.min(price.cast("double")).alias("min_price"),
        F.max(price.cast("double")).alias("max_price"),
        coalesce(exact_mean, avg(price.cast("double"))).alias("avg_price"),
    )


def profile_schema(pages: DataFrame) -> DataFrame:
    """Return the count and share of products for each combination of field and JSON type."""
    members = explode_products(pages).select(
        posexplode_outer("product").alias("place", "key", "value")
    )
    # Each product has exactly one row at position 0 (or a null position if it has no fields), so
    # counting those rows gives the total product count in the same pass.
    field_counts = materialize(
        members.groupBy("key", J.json_type(col("value")).alias("json_type")).agg(
            count("*").alias("products"),
            count_if(coalesce("place", lit(0)) == 0).alias("firsts"),
        )
    )
    total_products = field_counts.agg(F.sum("firsts")).scalar()
    return field_counts.filter(isnotnull("key")).select(
        J.as_text(col("key")).alias("field"),
        "json_type",
        "products",
        (col("products") / total_products).alias("share"),
    )


def _fields_as_json(fields: Sequence[str]) -> dict[str, Column]:
    return {name: J.as_json(field(name)) for name in fields}


def _exact_sum(price: Column) -> Column:
    """Sum string prices as decimals, returning null if any price or the sum overflows."""
    decimal_price = price.try_cast(PRICE_DECIMAL_TYPE)
    return when(count(decimal_price) == count(price), try_sum(decimal_price))


def _mean_to_cents(price: Column) -> Column:
    """Compute the exact mean of string prices, rounded half away from zero to two decimals.

    Decimal division would lose precision before rounding, so this uses integer division in
    half-cent units instead.
    """
    total = _exact_sum(price)
    approx_mean = avg(price.cast("double"))
    half_cent_divisor = count(price) * lit("0.005").cast("decimal(3,3)")
    mean_half_cents = call_function("div", F.abs(total), half_cent_divisor)
    exact_mean = signum(total) * shiftright(mean_half_cents + 1, 1) / 100 + 0.0
    return coalesce(
        when(F.abs(approx_mean) < _MAX_EXACT_MEAN, exact_mean), F.round(approx_mean, 2)
    )
