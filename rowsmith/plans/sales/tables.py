"""Table definitions for the star schema. All non-key columns are nullable."""

from rowsmith.functions.money import MONEY_TYPE
from rowsmith.sources.definitions import Field, Identity, TableDefinition

_LABEL = "varchar(260)"

PRODUCTS = TableDefinition(
    "star_products",
    (
        Field("product_id", "bigint"),
        Field("product_name", _LABEL),
        Field("category", _LABEL),
        Field("price", MONEY_TYPE),
    ),
    primary_key=("product_id",),
    identity=Identity("product_id"),
)

CUSTOMERS = TableDefinition(
    "star_customers",
    (
        Field("customer_id", "bigint"),
        Field("first_name", _LABEL),
        Field("last_name", _LABEL),
        Field("region", _LABEL),
    ),
    primary_key=("customer_id",),
    identity=Identity("customer_id"),
)

SALES = TableDefinition(
    "star_sales",
    (
        Field("sale_id", "bigint"),
        Field("product_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("sale_date", "date"),
        Field("quantity", "int"),
        Field("total_amount", MONEY_TYPE),
    ),
    primary_key=("sale_id",),
    identity=Identity("sale_id"),
    foreign_keys={"product_id": PRODUCTS, "customer_id": CUSTOMERS},
)
