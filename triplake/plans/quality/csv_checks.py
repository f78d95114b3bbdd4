"""Pre-load checks on raw CSV lines (``line_id``, ``filename``, ``line``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lead,
    length,
    lit,
    lower,
    nullifzero,
    posexplode,
    sequence,
    substring_index,
    when,
    zeroifnull,
)

from triplake.feeds import WAREHOUSE_TYPES, Feed, FieldKind
from triplake.functions import csv_forms
from triplake.functions.csv_forms import BAD, GOOD, LONG, NO_DATA
from triplake.functions.file_names import file_month
from triplake.functions.keys import binary_row_key
from triplake.functions.times import month_label
from triplake.months import Month
from triplake.operators.numbering import number_selected_rows
from triplake.sources.literals import create_literal_df
from triplake.sources.trip_lines import classify_lines, parse, with_rejection_reason

# Bit flags for a value's candidate types. A column's types are the bitwise AND over its values.
_INTEGER, _NUMBER, _TIME = 1, 2, 4


def file_validation(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's line counts by kind, header validity, and if a strict load accepts it."""
    kind = col("kind")
    header = ",".join(feed.columns)
    is_header = (length("line") == len(header)) & (lower("line") == header)
    first_header_id = F.min(when(is_header, col("line_id")))
    return (
        classify_lines(lines, feed.fields)
        .groupBy("filename")
        .agg(
            count_if(kind != NO_DATA).alias("data_lines"),
            count_if(kind == GOOD).alias("good_lines"),
            count_if(kind == LONG).alias("long_lines"),
            count_if(kind == BAD).alias("bad_lines"),
            first_header_id.eqNullSafe(F.min("line_id")).alias("header_ok"),
        )
        .withColumn("strict_ok", col("good_lines") == col("data_lines"))
    )


def delivery_calendar(
    lines: DataFrame,
    feed: Feed,
    expected: DataFrame,
    first: Month | None = None,
    last: Month | None = None,
) -> DataFrame:
    """Report a feed's delivery completeness for every month from ``first`` to ``last``.

    The default range spans the feed's delivered and ``expected`` files, based on ``filename``.
    ``status`` is ``missing`` without a file, ``empty`` without a data line, ``small`` if under
    half the mean line count of non-empty files in the previous three months, and otherwise ``ok``.
    """
    boundary_files = [
        (feed.file_name(month, "csv"),) for month in (first, last) if month
    ]
    expected_files = expected.select("filename").filter(
        col("filename").startswith(feed.stem)
    )
    expected_files = expected_files.union(
        create_literal_df(lines.sparkSession, boundary_files, "filename string")
    )
    is_data = csv_forms.is_data_line(col("line"))
    files = lines.groupBy("filename").agg(count_if(is_data).alias("data_lines"))
    monthly_counts = (
        files.unionByName(expected_files, allowMissingColumns=True)
        .groupBy(
            file_month("filename").alias("start"), _feed_from_filename().alias("series")
        )
        .agg(F.sum("data_lines").alias("data_lines"))
    )
    # Fill in the months between each file and the next. Windows hold only one row per month.
    next_start = lead("start").over(Window.partitionBy("series").orderBy("start"))
    spans = monthly_counts.withColumn(
        "end", coalesce(add_months(next_start, -1), "start")
    )
    months = spans.withColumn(
        "day", explode(sequence("start", "end", expr("INTERVAL 1 MONTH")))
    ).withColumn("size", when(col("day") == col("start"), col("data_lines")))

    size = col("size")
    trailing_window = Window.partitionBy("series").orderBy("day").rowsBetween(-3, -1)
    status = (
        when(size.isNull(), "missing")
        .when(size == 0, "empty")
        .when(size < avg(nullifzero(size)).over(trailing_window) / 2, "small")
        .otherwise("ok")
    )
    return months.select(
        lit(feed.name).alias("feed"),
        month_label("day").alias("month"),
        zeroifnull(size).alias("data_lines"),
        status.alias("status"),
    ).filter(col("month").between(str(first or "0000-01"), str(last or "9999-12")))


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each line a strict load rejects, with its line number in the file and the reason."""
    is_rejected = csv_forms.classify_line(col("line"), feed.fields).isin(LONG, BAD)
    numbered = number_selected_rows(
        lines, "filename", "line_id", is_rejected, "line_number"
    )
    return with_rejection_reason(numbered, feed.fields).select(
        "filename", "line_id", "line_number", "reason", "bad_field", "line"
    )


def inferred_types(lines: DataFrame, feed: Feed) -> DataFrame:
    """Infer the narrowest type that fits all values per file and field, ignoring declared types.

    Lines with too few fields are excluded, since their values cannot be mapped to columns.
    """
    line = col("line")
    split_lines = classify_lines(
        lines.filter(csv_forms.is_data_line(line)), feed.fields
    ).select(
        "filename",
        (col("kind") != BAD).alias("fits"),
        csv_forms.split_fields(line, feed.fields).alias("values"),
    )
    complete_values = when(F.size("values") >= len(feed.columns), col("values"))
    values = split_lines.select(
        "filename", "fits", posexplode(complete_values).alias("place", "value")
    )
    value = col("value")
    column_stats = (
        values.filter(col("place") < len(feed.columns))
        .groupBy("filename", "place")
        .agg(
            count_if(value != "").alias("value_count"),
            bit_and(_infer_candidate_types(value, feed)).alias("types"),
        )
    )

    def all_match_type(type_flag: int) -> Column:
        return col("types").bitwiseAND(type_flag) != 0

    inferred_type = (
        when(all_match_type(_INTEGER), "bigint")
        .when(all_match_type(_NUMBER), "double")
        .when(all_match_type(_TIME), "timestamp")
        .otherwise("string")
    )
    return column_stats.select(
        "filename",
        get(lit(list(feed.columns)), "place").alias("column_name"),
        "value_count",
        inferred_type.alias("inferred_type"),
    )


def load_accounts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute expected counts for loading a feed's files into the warehouse in filename order.

    Per file, data lines equal bad lines plus skipped rows plus inserted rows. The counts come
    from the raw lines alone, so they can be reconciled against what a load reports.
    """
    key = when(col("kind").isin(GOOD, LONG), binary_row_key(feed))
    keyed = parse(lines, feed.fields, WAREHOUSE_TYPES).select(
        "filename", "kind", key.alias("key")
    )
    # Pre-aggregate duplicates so the window below sees one row per file, even for a hot key.
    per_key = keyed.groupBy("key", "filename").agg(
        count("key").alias("copies"), count_if(col("kind") == BAD).alias("bad")
    )
    first_file = F.min("filename").over(Window.partitionBy("key"))
    is_inserted = isnotnull("key") & (col("filename") == first_file)
    per_file = (
        per_key.withColumn("inserted", when(is_inserted, col("copies")).otherwise(0))
        .groupBy("filename")
        .agg(
            F.sum(col("copies") + col("bad")).alias("data_lines"),
            F.sum("bad").alias("bad_lines"),
            F.sum(col("copies") - col("inserted")).alias("skipped_rows"),
            F.sum("inserted").alias("inserted_rows"),
            F.sum(greatest(col("inserted") - 1, lit(0))).alias("surplus_copies"),
        )
    )
    # The window holds only one row per month of the feed.
    cumulative_window = Window.partitionBy(_feed_from_filename()).orderBy("filename")
    return per_file.withColumn(
        "target_rows", F.sum("inserted_rows").over(cumulative_window)
    )


def _feed_from_filename() -> Column:
    """Extract the feed name from the filename prefix."""
    return substring_index("filename", "_", 1)


def _infer_candidate_types(value: Column, feed: Feed) -> Column:
    """Return a value's type bitmask. Valid lines use declared field kinds to skip most regexes."""

    def is_validated_as(*kinds: FieldKind) -> Column:
        positions = [
            position
            for position, field in enumerate(feed.fields)
            if field.kind in kinds
        ]
        return col("fits") & col("place").isin(positions)

    numeric_types = when(value.contains("."), _NUMBER).otherwise(_INTEGER | _NUMBER)
    return (
        when(value == "", None)
        .when(
            is_validated_as(
                FieldKind.ID, FieldKind.CODE, FieldKind.COUNT, FieldKind.AMOUNT
            ),
            numeric_types,
        )
        .when(is_validated_as(FieldKind.TIME), _TIME)
        .when(csv_forms.matches_pattern(value, csv_forms.INTEGER), _INTEGER | _NUMBER)
        .when(csv_forms.matches_pattern(value, csv_forms.NUMBER_PATTERN), _NUMBER)
        .when(csv_forms.matches_pattern(value, csv_forms.TIME), _TIME)
        .otherwise(0)
    )
