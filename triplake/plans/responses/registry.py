"""Extract image pull counts from container registry responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from triplake.functions import json_values as J

COUNT_FIELD = "pull_count"
MISSING_PLACEHOLDER = "Not available"


def extract_pull_counts(
    responses: DataFrame, key: str = COUNT_FIELD, default: str = MISSING_PLACEHOLDER
) -> DataFrame:
    """Extract each response's top-level ``key`` as a string and flag whether the body parsed.

    A missing key yields ``default``. An explicit null, or a body that is not a valid JSON object,
    yields null.
    """
    document = col("document")
    return responses.withColumn("document", J.parse_object(col("body"))).select(
        "response_id",
        "image_name",
        document.isNotNull().alias("parsed"),
        J.as_text(J.get_member(document, key, default)).alias("downloads"),
    )


def get_latest_pull_counts(responses: DataFrame) -> DataFrame:
    """Return the response count and the latest valid integer pull count for each image.

    This is a plain aggregation, so streaming results do not depend on arrival order.
    """
    pull_count = J.get_member(J.parse_object(col("body")), COUNT_FIELD)
    parsed_responses = responses.withColumn("count", pull_count).withColumn(
        "downloads", J.as_number(col("count"), "bigint")
    )
    valid_record = when(
        isnotnull("downloads"), struct("fetched_at", "response_id", "downloads")
    )
    return (
        parsed_responses.groupBy("image_name")
        .agg(count("*").alias("responses"), F.max(valid_record).alias("newest"))
        .select("image_name", "responses", "newest.downloads", "newest.fetched_at")
    )
