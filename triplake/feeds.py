"""The two trip feeds: their fields in file order, what those mean, and how they are typed.

Every load, check and report takes a :class:`Feed`, so none of them is written twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from triplake.months import Month


class FieldKind(Enum):
    """What a field holds. This decides its form in a CSV file and its type in a table."""

    ID = auto()
    CODE = auto()
    COUNT = auto()
    AMOUNT = auto()
    TIME = auto()
    TEXT = auto()


TypeMapping = Mapping[FieldKind, DataType]

# Numbers throughout, as in the monthly Parquet files.
ANALYSIS_TYPES: TypeMapping = {
    FieldKind.ID: LongType(),
    FieldKind.CODE: LongType(),
    FieldKind.COUNT: LongType(),
    FieldKind.AMOUNT: DoubleType(),
    FieldKind.TIME: TimestampNTZType(),
    FieldKind.TEXT: StringType(),
}
# Ids stay text, and counts take 32 bits.
STRICT_TYPES: TypeMapping = {
    **ANALYSIS_TYPES,
    FieldKind.ID: StringType(),
    FieldKind.CODE: IntegerType(),
    FieldKind.COUNT: IntegerType(),
}
# Ids and codes stay text, and amounts are exact decimals.
WAREHOUSE_TYPES: TypeMapping = {
    **ANALYSIS_TYPES,
    FieldKind.ID: StringType(),
    FieldKind.CODE: StringType(),
    FieldKind.AMOUNT: DecimalType(38, 9),
}

# The documented values of the coded fields.
VENDORS = (1, 2)
RATE_CODES = (1, 2, 3, 4, 5, 6)
PAYMENT_TYPES = {
    1: "card",
    2: "cash",
    3: "no charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}
STANDARD_RATE = 1
CARD, CASH = 1, 2

# A meter reading of this many miles or more is a fault, not a trip.
IMPLAUSIBLE_MILES = 100

LOCATIONS = ("pulocationid", "dolocationid")


@dataclass(frozen=True)
class Field:
    """One field of a trip record."""

    name: str
    kind: FieldKind
    description: str


_FIELDS = (
    Field("vendorid", FieldKind.ID, "Code of the meter provider that sent the record"),
    Field(
        "tpep_pickup_datetime",
        FieldKind.TIME,
        "Wall-clock time at which the trip began",
    ),
    Field(
        "tpep_dropoff_datetime",
        FieldKind.TIME,
        "Wall-clock time at which the trip ended",
    ),
    Field(
        "lpep_pickup_datetime",
        FieldKind.TIME,
        "Wall-clock time at which the trip began",
    ),
    Field(
        "lpep_dropoff_datetime",
        FieldKind.TIME,
        "Wall-clock time at which the trip ended",
    ),
    Field("passenger_count", FieldKind.COUNT, "Size of the party, entered by hand"),
    Field("trip_distance", FieldKind.AMOUNT, "Metered miles"),
    Field(
        "ratecodeid",
        FieldKind.ID,
        "1 standard, 2-3 airports, 4 out of town, 5 negotiated, 6 group",
    ),
    Field(
        "store_and_fwd_flag",
        FieldKind.TEXT,
        "Y if the vehicle held the record back, else N",
    ),
    Field("pulocationid", FieldKind.ID, "Zone in which the trip began"),
    Field("dolocationid", FieldKind.ID, "Zone in which the trip ended"),
    Field(
        "payment_type",
        FieldKind.COUNT,
        "1 card, 2 cash, 3 free, 4 dispute, 5 unknown, 6 voided",
    ),
    Field("trip_type", FieldKind.CODE, "1 street hail, 2 dispatch"),
    Field("fare_amount", FieldKind.AMOUNT, "Metered fare, before other charges"),
    Field("extra", FieldKind.AMOUNT, "Peak and night charges"),
    Field("mta_tax", FieldKind.AMOUNT, "Transit tax"),
    Field(
        "tip_amount", FieldKind.AMOUNT, "Tip paid by card; tips in cash go unrecorded"
    ),
    Field("tolls_amount", FieldKind.AMOUNT, "Tolls on the way"),
    Field("ehail_fee", FieldKind.AMOUNT, "Booking charge"),
    Field("improvement_surcharge", FieldKind.AMOUNT, "Flat charge on each trip"),
    Field(
        "congestion_surcharge",
        FieldKind.AMOUNT,
        "Charge for entering the congested area",
    ),
    Field("total_amount", FieldKind.AMOUNT, "All recorded charges together"),
)


@dataclass(frozen=True)
class Feed:
    """A series of monthly trip files: its name, time columns, and columns in file order."""

    name: str
    pickup: str
    dropoff: str
    columns: tuple[str, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The declared fields in file order."""
        by_name = {field.name: field for field in _FIELDS}
        return tuple(by_name[column] for column in self.columns)

    @property
    def identity(self) -> tuple[str, ...]:
        """The five fields that say which trip a row is about. Trips have no id of their own."""
        return ("vendorid", self.pickup, self.dropoff, *LOCATIONS)

    @property
    def priced_identity(self) -> tuple[str, ...]:
        """The identity with fare and distance, under which a corrected fare is another trip."""
        return (*self.identity, "fare_amount", "trip_distance")

    @property
    def charges(self) -> tuple[str, ...]:
        """The amounts that should add up to ``total_amount``."""
        amounts = (
            field.name for field in self.fields if field.kind is FieldKind.AMOUNT
        )
        return tuple(
            name for name in amounts if name not in ("trip_distance", "total_amount")
        )

    @property
    def stem(self) -> str:
        """What the names of the feed's files and tables start with."""
        return f"{self.name}_tripdata"

    def file_name(self, month: Month | str, extension: str) -> str:
        """The name of a month's file; with a wildcard as ``month``, a pattern of names."""
        return f"{self.stem}_{month}.{extension}"

    def schema(self, types: TypeMapping = ANALYSIS_TYPES) -> StructType:
        """The fields under one typing, each with its description as a column comment."""
        return StructType(
            [
                StructField(
                    field.name, types[field.kind], True, {"comment": field.description}
                )
                for field in self.fields
            ]
        )


# The columns of each feed's CSV files, in the order in which they are published.
YELLOW = Feed(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)
GREEN = Feed(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

FEEDS = {feed.name: feed for feed in (YELLOW, GREEN)}
