"""The shop's data model: ten constrained tables and the four collections they nest into."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

NOW = "now"
PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(12,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Allowed roles and statuses, each listed in sort order.
ROLES = ("ADMIN", "MANAGER", "CLIENT")
ORDER_STATUSES = ("CART", "PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
PAYMENT_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REFUNDED")
SHIPMENT_STATUSES = ("PENDING", "SHIPPED", "IN_TRANSIT", "DELIVERED", "RETURNED")

# An order in any other status counts as a sale, whether or not it is paid.
UNSOLD_STATUSES = ("CART", "CANCELLED")

# A product with fewer units than this is low on stock.
LOW_STOCK_THRESHOLD = 25


class ConstraintViolation(ValueError):
    """Raised when a single statement would violate a schema constraint."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` and ``minimum`` are strings; ``default`` may be NOW."""

    name: str
    type: str
    nullable: bool = False
    default: str | None = None
    length: int | None = None
    labels: tuple[str, ...] | None = None
    minimum: str | None = None
    hashed: bool = False
    parent: str | None = None
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition with primary key ``id`` and an optional unique key, ``unique``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _define_table(name: str, *fields: Field, unique: tuple[str, ...] = ()) -> Table:
    return Table(name, (Field("id", "bigint"), *fields), unique)


def _text_field(name: str, length: int, nullable: bool = False) -> Field:
    return Field(name, "string", length=length, nullable=nullable)


def _key(name: str, parent: str, cascade: bool = False) -> Field:
    return Field(name, "bigint", parent=parent, cascade=cascade)


_ACTIVE = Field("active", "boolean", default="1")
_CREATED_AT = Field("created_at", TIMESTAMP_TYPE, default=NOW)
_UPDATED_AT = Field("updated_at", TIMESTAMP_TYPE, default=NOW)

# Table definitions with their columns, constraints, defaults and keys, parents before children.
_TABLES_IN_DEPENDENCY_ORDER = (
    _define_table(
        "users",
        _text_field("email", 150),
        Field("password", "string", length=255, hashed=True),
        _text_field("name", 100),
        _text_field("last_name", 100),
        Field("role", "string", labels=ROLES, default="CLIENT"),
        _ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
        unique=("email",),
    ),
    _define_table(
        "address",
        _key("user_id", "users", cascade=True),
        _text_field("street", 200),
        _text_field("number", 20),
        _text_field("city", 100),
        _text_field("postal_code", 20, nullable=True),
        Field("is_default", "boolean", default="0"),
        _CREATED_AT,
    ),
    _define_table(
        "category",
        _text_field("name", 100),
        _text_field("description", 255, nullable=True),
        _ACTIVE,
        _CREATED_AT,
        unique=("name",),
    ),
    _define_table(
        "subcategory",
        _key("category_id", "category", cascade=True),
        _text_field("name", 100),
        _text_field("description", 255, nullable=True),
        _ACTIVE,
        _CREATED_AT,
        unique=("category_id", "name"),
    ),
    _define_table(
        "product",
        _key("subcategory_id", "subcategory"),
        _text_field("name", 150),
        Field("price", PRICE_TYPE, minimum="0"),
        _text_field("size", 50, nullable=True),
        Field("stock", "int", default="0", minimum="0"),
        _text_field("brand", 100, nullable=True),
        _ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
    ),
    _define_table(
        "orders",
        _key("user_id", "users"),
        _key("address_id", "address"),
        Field("order_date", TIMESTAMP_TYPE, default=NOW),
        Field("status", "string", labels=ORDER_STATUSES, default="CART"),
        Field("total", MONEY_TYPE, default="0.00"),
        _UPDATED_AT,
    ),
    _define_table(
        "order_item",
        _key("order_id", "orders", cascade=True),
        _key("product_id", "product"),
        Field("quantity", "int", default="1", minimum="1"),
        Field("unit_price", PRICE_TYPE),
        unique=("order_id", "product_id"),
    ),
    _define_table(
        "payment",
        _key("order_id", "orders"),
        Field("amount", MONEY_TYPE, minimum="0.01"),
        _text_field("method", 50),
        Field("status", "string", labels=PAYMENT_STATUSES, default="PENDING"),
        Field("paid_at", TIMESTAMP_TYPE, nullable=True),
        _CREATED_AT,
    ),
    _define_table(
        "shipment",
        _key("order_id", "orders"),
        _text_field("tracking_number", 100, nullable=True),
        _text_field("shipping_method", 50),
        Field("status", "string", labels=SHIPMENT_STATUSES, default="PENDING"),
        Field("shipped_at", TIMESTAMP_TYPE, nullable=True),
        Field("delivered_at", TIMESTAMP_TYPE, nullable=True),
        _CREATED_AT,
    ),
    _define_table(
        "bill",
        _key("order_id", "orders"),
        _text_field("reference", 50),
        Field("total", MONEY_TYPE),
        _CREATED_AT,
        unique=("reference",),
    ),
)

TABLES = {table.name: table for table in _TABLES_IN_DEPENDENCY_ORDER}
FOREIGN_KEYS = [
    (table.name, key)
    for table in _TABLES_IN_DEPENDENCY_ORDER
    for key in table.foreign_keys
]


def group_tables_by_dependency_level() -> list[list[Table]]:
    """Group the tables so that every table's parents are in an earlier group."""
    depth: dict[str, int] = {}
    for table in _TABLES_IN_DEPENDENCY_ORDER:
        depth[table.name] = max(
            (depth[key.parent] + 1 for key in table.foreign_keys), default=0
        )
    return [
        [table for table in _TABLES_IN_DEPENDENCY_ORDER if depth[table.name] == level]
        for level in range(max(depth.values()) + 1)
    ]


class EmbedMode(Enum):
    """How related rows are embedded in a document."""

    ALL = auto()  # all child rows as an array, without the foreign key to the parent
    LAST = auto()  # the last child row, with all its columns
    SNAPSHOT = auto()  # a copy of the referenced row, replacing the foreign key


@dataclass(frozen=True)
class Embedding:
    """A document field ``into`` that embeds rows of ``table``, joined on foreign key ``key``."""

    into: str
    how: EmbedMode
    table: str
    key: str

    @property
    def dropped_keys(self) -> list[str]:
        """The columns dropped from the embedded rows."""
        return [self.key] if self.how is EmbedMode.ALL else []


@dataclass(frozen=True)
class Collection:
    """A collection with one document per ``root`` row, with embedded fields appended in order."""

    name: str
    root: str
    embeddings: tuple[Embedding, ...] = ()

    @property
    def tables(self) -> list[str]:
        return [self.root, *(embedding.table for embedding in self.embeddings)]

    @property
    def added_fields(self) -> list[str]:
        return [embedding.into for embedding in self.embeddings]

    @property
    def replaced_keys(self) -> list[str]:
        """The root table's foreign keys that are replaced by a snapshot."""
        return [
            embedding.key
            for embedding in self.embeddings
            if embedding.how is EmbedMode.SNAPSHOT
        ]


CATEGORIES = Collection(
    "categories",
    "category",
    (Embedding("subcategories", EmbedMode.ALL, "subcategory", "category_id"),),
)
USERS = Collection(
    "users", "users", (Embedding("addresses", EmbedMode.ALL, "address", "user_id"),)
)
ORDERS = Collection(
    "orders",
    "orders",
    (
        Embedding("shipping_address", EmbedMode.SNAPSHOT, "address", "address_id"),
        Embedding("items", EmbedMode.ALL, "order_item", "order_id"),
        Embedding("payment", EmbedMode.LAST, "payment", "order_id"),
        Embedding("bill", EmbedMode.LAST, "bill", "order_id"),
        Embedding("shipment", EmbedMode.LAST, "shipment", "order_id"),
    ),
)
PRODUCTS = Collection("products", "product")

COLLECTIONS = {
    collection.name: collection for collection in (CATEGORIES, USERS, ORDERS, PRODUCTS)
}
