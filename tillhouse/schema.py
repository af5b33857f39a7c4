"""Table schemas and constraints for the retail chain.

Parquet does not enforce these constraints. They are plain metadata that the loaders, audits
and cascading deletes use to build their joins and filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

ID = "bigint"
INT = "int"
MONEY = "decimal(10,2)"
UNROUNDED_MONEY = "decimal(14,4)"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
TEXT_LIST = "array<string>"

MAX_STOCK = 2**31 - 1

# ON DELETE actions for foreign keys.
CASCADE = "cascade"
SET_NULL = "set_null"
RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls pass the ``minimum`` and ``parent`` checks."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    unique: bool = False
    defaults_to_today: bool = False
    parent: str | None = None
    on_delete: str = RESTRICT


@dataclass(frozen=True)
class Table:
    """A table's name and columns."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str | None:
        """The primary key: the first column if it is unique, otherwise ``None``."""
        return self.fields[0].name if self.fields[0].unique else None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def requiring(self, column: str) -> Table:
        """Return a copy of this table with ``column`` marked as required."""
        fields = (
            replace(f, required=True) if f.name == column else f for f in self.fields
        )
        return Table(self.name, tuple(fields))


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _primary_key(name: str) -> Field:
    return Field(name, ID, required=True, unique=True)


def _text_field(name: str, max_length: int = 255, unique: bool = False) -> Field:
    return Field(name, TEXT, required=True, max_length=max_length, unique=unique)


STORES = _table(
    "stores",
    _primary_key("store_id"),
    _text_field("name"),
    _text_field("location"),
    Field("manager_id", ID),
)
EMPLOYEES = _table(
    "employees",
    _primary_key("employee_id"),
    _text_field("name"),
    _text_field("role", 100),
    Field("store_id", ID, parent="stores", on_delete=SET_NULL),
    Field("salary", MONEY, minimum=0),
    Field("manager_id", ID, parent="employees", on_delete=SET_NULL),
    Field("hire_date", DATE),
)
CUSTOMERS = _table(
    "customers",
    _primary_key("customer_id"),
    _text_field("name"),
    _text_field("email", unique=True),
    _text_field("phone", 20, unique=True),
    _text_field("city"),
)
SUPPLIERS = _table(
    "suppliers",
    _primary_key("supplier_id"),
    _text_field("name"),
    _text_field("contact_person"),
    _text_field("phone", 20, unique=True),
    _text_field("city"),
)
PRODUCTS = _table(
    "products",
    _primary_key("product_id"),
    _text_field("name"),
    _text_field("category", 100),
    Field("price", MONEY, minimum=0),
    Field("stock", INT, minimum=0),
    Field("supplier_id", ID, parent="suppliers", on_delete=CASCADE),
)
STORE_ORDERS = _table(
    "store_orders",
    _primary_key("order_id"),
    Field("customer_id", ID, parent="customers", on_delete=CASCADE),
    Field("store_id", ID, parent="stores", on_delete=SET_NULL),
    Field("order_date", DATE, required=True, defaults_to_today=True),
    Field("total_amount", MONEY, minimum=0),
    Field("order_status", TEXT),
)
ORDER_ITEMS = _table(
    "order_items",
    _primary_key("order_item_id"),
    Field("order_id", ID, parent="store_orders", on_delete=CASCADE),
    Field("product_id", ID, parent="products", on_delete=CASCADE),
    Field("quantity", INT, minimum=1),
    Field("price", MONEY, minimum=0),
)
PAYMENTS = _table(
    "payments",
    _primary_key("payment_id"),
    Field("order_id", ID, parent="store_orders", on_delete=CASCADE),
    Field("amount", MONEY, minimum=0),
    _text_field("payment_method", 50),
    Field("payment_date", DATE, required=True, defaults_to_today=True),
)
SHIPMENTS = _table(
    "shipments",
    _primary_key("shipment_id"),
    Field("product_id", ID, parent="products", on_delete=RESTRICT),
    Field("quantity", INT, required=True),
    Field("shipment_date", DATE, defaults_to_today=True),
)
MONTHLY_SALES = _table(
    "monthly_sales",
    Field("store_id", ID, parent="stores", on_delete=RESTRICT),
    Field("month", TEXT),
    Field("total_sales", MONEY),
)
EMPLOYEE_AUDIT = _table(
    "employee_audit",
    _primary_key("audit_id"),
    Field("employee_id", ID),
    Field("name", TEXT),
    Field("role", TEXT),
    Field("store_id", ID),
    Field("salary", MONEY),
    Field("manager_id", ID),
    Field("deleted_at", TIMESTAMP, defaults_to_today=True),
)

# Point-of-sale and back-office requests. Rows that share a request_id are duplicate deliveries.
WORK_REQUESTS = _table(
    "work_requests",
    Field("request_id", ID, required=True),
    Field("requested_at", TIMESTAMP, required=True),
    Field("kind", TEXT, required=True),
    Field("customer_id", ID),
    Field("employee_id", ID),
    Field("product_id", ID),
    Field("order_id", ID),
    Field("store_id", ID),
    Field("supplier_id", ID),
    Field("name", TEXT),
    Field("email", TEXT),
    Field("phone", TEXT),
    Field("city", TEXT),
    Field("quantity", INT),
    Field("hire_date", DATE),
)
# Data rows from uploaded spreadsheets, stored as raw cell text with the sheet's own header.
SHEET_ROWS = _table(
    "sheet_rows",
    _primary_key("row_id"),
    Field("file_id", ID, required=True),
    Field("target_table", TEXT, required=True),
    Field("uploaded_at", TIMESTAMP, required=True),
    Field("header", TEXT_LIST, required=True),
    Field("cells", TEXT_LIST, required=True),
)
# Typed but unvalidated orders, submitted in batches.
PENDING_ORDERS = _table(
    "pending_orders",
    _primary_key("row_id"),
    Field("batch_id", ID, required=True),
    Field("order_status", TEXT),
    Field("store_id", ID),
    Field("order_id", ID),
    Field("total_amount", UNROUNDED_MONEY),
    Field("customer_id", ID),
)
# Ids of processed requests, tracked for idempotency so that a redelivery is a no-op.
APPLIED_REQUESTS = _table("applied_requests", _primary_key("request_id"))

# Valid upload targets, in dependency order (parents before children).
KEYED_TABLES = (
    STORES,
    EMPLOYEES,
    CUSTOMERS,
    SUPPLIERS,
    PRODUCTS,
    STORE_ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
)
EXTRACTED_TABLES = (*KEYED_TABLES, MONTHLY_SALES)
STORED_TABLES = (*EXTRACTED_TABLES, EMPLOYEE_AUDIT)
FEEDS = (WORK_REQUESTS, SHEET_ROWS, PENDING_ORDERS)
DECLARED_TABLES = (*STORED_TABLES, *FEEDS, APPLIED_REQUESTS)


def table_named(name: str, among: tuple[Table, ...] = DECLARED_TABLES) -> Table:
    """Look up a table definition by exact name, or raise ``ValueError``."""
    for table in among:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; expected one of {[t.name for t in among]}"
    )
