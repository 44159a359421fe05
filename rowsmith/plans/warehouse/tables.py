"""Table definitions for the warehouse. No table has a key, and all columns are nullable."""

from rowsmith.functions.money import MONEY_TYPE
from rowsmith.sources.definitions import Field, TableDefinition

NUMBERS = TableDefinition("numbers", (Field("number", "bigint"),))

PRODUCTS = TableDefinition(
    "warehouse_products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "varchar(260)"),
        Field("product_category", "varchar(260)"),
        Field("price", MONEY_TYPE),
    ),
)

STAGED_PRODUCTS = TableDefinition(
    "staged_products",
    (PRODUCTS["product_id"], PRODUCTS["product_category"], PRODUCTS["price"]),
)
