"""Jobs that process saved API responses from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplake.plans.responses import inferred, products, registry
from triplake.sources.dataset import read_table
from triplake.sources.json_files import write_record_arrays
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table, create_temp_namespace


def avg_price_by_brand(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = products.DEFAULT_FIELDS,
    folder: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Export selected product fields as JSON and write the mean price per brand to a table."""
    target = Table(
        spark, f"{namespace or create_temp_namespace(spark)}.avg_price_by_brand"
    )
    pages = read_table(spark, data_dir, "product_pages")
    return products.write_mean_prices(
        pages, folder or _scratch_records_path(spark), target, fields
    )


def product_field_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("title", "brand", "price"),
    folder: str | None = None,
) -> DataFrame:
    """Export selected product fields as JSON, distinguishing missing keys from explicit nulls."""
    pages = read_table(spark, data_dir, "product_pages")
    return products.export_product_fields(
        pages, fields, folder or _scratch_records_path(spark)
    )


def product_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and frequency of each field in the product records."""
    return products.profile_schema(read_table(spark, data_dir, "product_pages"))


def inferred_product_table(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stage products as JSON arrays and load them into a table with an inferred schema."""
    table = Table(spark, f"{namespace or create_temp_namespace(spark)}.products")
    with ScratchDirectory(spark) as scratch:
        records = products.records(read_table(spark, data_dir, "product_pages"))
        write_record_arrays(records, scratch.path)
        inferred.load_record_arrays(scratch.path, table)
    return inferred.select_standard_fields(table.read())


def registry_pull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pull count from each registry response, with a default if the key is missing."""
    return registry.extract_pull_counts(
        read_table(spark, data_dir, "registry_responses")
    )


def _scratch_records_path(spark: SparkSession) -> str:
    return f"{ScratchDirectory(spark).path}/products.json"
