"""Schemas, keys and text conventions for the five source exports and the two message feeds."""

from dataclasses import dataclass
from typing import NamedTuple

DATE = "date"
MONEY = "decimal(12,2)"


class Field(NamedTuple):
    """An exported column: its warehouse name, cleaned type and expected CSV header."""

    name: str
    type: str
    header: str

    @property
    def export_type(self) -> str:
        """The raw type before cleaning, when dates and monetary amounts are still strings."""
        return "string" if self.type in (DATE, MONEY) else self.type


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table in the star schema.

    `key` is the intended primary key: it is audited, never enforced. Unparseable dates or amounts fail the
    load of a `strict` table, because revenue depends on them; in other tables they become null.
    """

    name: str
    file_name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    strict: bool = False
    encoding: str = "UTF-8"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def export_schema(self) -> str:
        return ", ".join(f"{field.name} {field.export_type}" for field in self.fields)

    def columns_of(self, *types: str) -> list[str]:
        """Return the columns whose cleaned type is one of `types`."""
        return [field.name for field in self.fields if field.type in types]


SALES = TableSpec(
    name="sales",
    file_name="Sales.csv",
    key=("order_number", "line_item"),
    strict=True,
    fields=(
        Field("order_number", "bigint", "Order Number"),
        Field("line_item", "int", "Line Item"),
        Field("order_date", DATE, "Order Date"),
        Field("delivery_date", DATE, "Delivery Date"),
        Field("customer_key", "bigint", "CustomerKey"),
        Field("store_key", "bigint", "StoreKey"),
        Field("product_key", "bigint", "ProductKey"),
        Field("quantity", "int", "Quantity"),
        Field("currency_code", "string", "Currency Code"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    file_name="Products.csv",
    key=("product_key",),
    strict=True,
    fields=(
        Field("product_key", "bigint", "ProductKey"),
        Field("product_name", "string", "Product Name"),
        Field("brand", "string", "Brand"),
        Field("color", "string", "Color"),
        Field("unit_cost_usd", MONEY, "Unit Cost USD"),
        Field("unit_price_usd", MONEY, "Unit Price USD"),
        Field("subcategory_key", "bigint", "SubcategoryKey"),
        Field("category_key", "bigint", "CategoryKey"),
        Field("category", "string", "Category"),
    ),
)

CUSTOMERS = TableSpec(
    name="customers",
    file_name="Customers.csv",
    key=("customer_key",),
    encoding="ISO-8859-1",
    fields=(
        Field("customer_key", "bigint", "CustomerKey"),
        Field("name", "string", "Name"),
        Field("gender", "string", "Gender"),
        Field("birthday", DATE, "Birthday"),
        Field("state_code", "string", "State Code"),
        Field("zip_code", "string", "Zip Code"),
        Field("country", "string", "Country"),
    ),
)

STORES = TableSpec(
    name="stores",
    file_name="Stores.csv",
    key=("store_key",),
    fields=(
        Field("store_key", "bigint", "StoreKey"),
        Field("country", "string", "Country"),
        Field("state", "string", "State"),
        Field("square_meters", "double", "Square Meters"),
        Field("open_date", DATE, "Open Date"),
    ),
)

EXCHANGE_RATES = TableSpec(
    name="exchange_rates",
    file_name="Exchange_Rates.csv",
    key=("rate_date", "currency"),
    fields=(
        Field("rate_date", DATE, "Date"),
        Field("currency", "string", "Currency"),
        Field("exchange", "decimal(18,6)", "Exchange"),
    ),
)

TABLES = {
    spec.name: spec for spec in (SALES, PRODUCTS, CUSTOMERS, STORES, EXCHANGE_RATES)
}

# The tables for which branches submit their own files.
BRANCH_DATASETS = (SALES, PRODUCTS, CUSTOMERS)

SALES_FEED_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, cancelled boolean, {SALES.export_schema}"
CUSTOMER_FEED_SCHEMA = (
    f"message_id bigint, sent_at timestamp_ntz, {CUSTOMERS.export_schema}"
)
BRANCH_FILES_SCHEMA = "file_id bigint, file_name string, dataset string, content binary"

# The `state` value that identifies the online store.
ONLINE = "Online"

# Maps headers exported as a single word to their warehouse column names.
KEY_RENAMES = {
    "customerkey": "customer_key",
    "storekey": "store_key",
    "productkey": "product_key",
    "subcategorykey": "subcategory_key",
    "categorykey": "category_key",
}
