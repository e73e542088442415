"""Schemas of the four report feeds: their columns, types and constraints."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column

from martwright.functions import csv_text


class FieldType(StrEnum):
    """The type a column's raw text is validated against. Also used as the error reason when validation fails."""

    INTEGER = "integer"
    MONEY = "money"
    TIME = "time"
    UUID = "uuid"
    TEXT = "text"


@dataclass(frozen=True)
class Field:
    """A column in a feed's schema."""

    name: str
    kind: FieldType
    sql_type: str
    max_length: int | None = None

    def convert(self, text: Column) -> Column:
        """Cast ``text`` to this field's type, returning null for invalid values."""
        match self.kind:
            case FieldType.INTEGER:
                return csv_text.to_integer(text, self.sql_type)
            case FieldType.MONEY:
                return csv_text.to_money(text, self.sql_type)
            case FieldType.TIME:
                return csv_text.parse_timestamp(text)
            case FieldType.UUID:
                return csv_text.to_uuid(text)
            case FieldType.TEXT:
                return csv_text.to_text(text, self.max_length)


@dataclass(frozen=True)
class Feed:
    """The schema of a CSV feed and of the stage table with the same name.

    A ``numbered`` feed has an ``id`` column in addition to its fields. In files it is the source's own counter,
    which is dropped without validation; in the stage table it is a surrogate key assigned during the load.
    """

    name: str
    fields: tuple[Field, ...]
    numbered: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def column_names(self) -> list[str]:
        return ["id", *self.field_names] if self.numbered else self.field_names

    @property
    def time_column(self) -> str:
        return next(field.name for field in self.fields if field.kind is FieldType.TIME)

    @property
    def fields_ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def ddl(self) -> str:
        return f"id bigint, {self.fields_ddl}" if self.numbered else self.fields_ddl


ORDERS = Feed(
    "user_order_log",
    (
        Field("uniq_id", FieldType.UUID, "string"),
        Field("date_time", FieldType.TIME, "timestamp_ntz"),
        Field("city_id", FieldType.INTEGER, "int"),
        Field("city_name", FieldType.TEXT, "string", max_length=100),
        Field("customer_id", FieldType.INTEGER, "bigint"),
        Field("first_name", FieldType.TEXT, "string", max_length=100),
        Field("last_name", FieldType.TEXT, "string", max_length=100),
        Field("item_id", FieldType.INTEGER, "int"),
        Field("item_name", FieldType.TEXT, "string", max_length=100),
        Field("quantity", FieldType.INTEGER, "bigint"),
        Field("payment_amount", FieldType.MONEY, "decimal(14,2)"),
    ),
    numbered=True,
)

ACTIVITY = Feed(
    "user_activity_log",
    (
        Field("uniq_id", FieldType.UUID, "string"),
        Field("date_time", FieldType.TIME, "timestamp_ntz"),
        Field("action_id", FieldType.INTEGER, "bigint"),
        Field("customer_id", FieldType.INTEGER, "bigint"),
        Field("quantity", FieldType.INTEGER, "bigint"),
    ),
    numbered=True,
)

RESEARCH = Feed(
    "customer_research",
    (
        Field("date_id", FieldType.TIME, "timestamp_ntz"),
        Field("category_id", FieldType.INTEGER, "int"),
        Field("geo_id", FieldType.INTEGER, "int"),
        Field("sales_qty", FieldType.INTEGER, "int"),
        Field("sales_amt", FieldType.MONEY, "decimal(14,2)"),
    ),
)

PRICES = Feed(
    "price_log",
    (
        Field("datetime", FieldType.TIME, "timestamp_ntz"),
        Field("category_id", FieldType.INTEGER, "int"),
        Field("category_name", FieldType.TEXT, "string", max_length=50),
        Field("item_id", FieldType.INTEGER, "int"),
        Field("price", FieldType.MONEY, "decimal(10,2)"),
    ),
)

DAILY_FEEDS = (ORDERS, ACTIVITY, RESEARCH)
ALL_FEEDS = (*DAILY_FEEDS, PRICES)

# Values of action_id in the activity feed.
VIEW_ITEM = 2
ADD_TO_CART = 3
CHECK_OUT = 4


def get_file_names(feeds: Iterable[Feed]) -> list[str]:
    """Return the CSV file name of each feed."""
    return [feed.file_name for feed in feeds]
