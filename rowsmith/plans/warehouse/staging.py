"""Stage recategorized, repriced products in a session table, in a scratch table, or inline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.money import multiply_money
from rowsmith.functions.text import map_labels
from rowsmith.operators.joins import join_many_to_many
from rowsmith.plans.warehouse.tables import STAGED_PRODUCTS
from rowsmith.sources.catalog import Namespace, Table

# The default repricing rule and the manually entered row staged with it.
PRICE_CEILING = Decimal("50")
MARKUP = Decimal("1.10")
CATEGORY_LABELS = {"Video Games": "Gaming", "Sports Cards": "Collectibles"}
OTHER_CATEGORY_LABEL = "Retro Media"
MANUAL_ROWS = ((1, "Gaming", Decimal("42.42")),)


@dataclass(frozen=True)
class Repricing:
    """A rule that selects products for staging and updates their category and price."""

    ceiling: Decimal = PRICE_CEILING
    markup: Decimal = MARKUP
    labels: Mapping[str, str] = field(default_factory=CATEGORY_LABELS.copy)
    other_label: str = OTHER_CATEGORY_LABEL

    def apply(self, products: DataFrame) -> DataFrame:
        """Select products priced below the ceiling, then remap categories and apply the markup."""
        category = map_labels(F.col("product_category"), self.labels, self.other_label)
        return products.where(F.col("price") < F.lit(self.ceiling)).select(
            "product_id",
            category.alias("product_category"),
            multiply_money(F.col("price"), self.markup).alias("price"),
        )


def join_with_staged(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Join products to staged rows on `product_id`. Both sides may have duplicate keys."""
    return join_many_to_many(
        products.select(
            "product_id", "product_name", F.col("price").alias("stored_price")
        ),
        staged.toDF("product_id", "staged_category", "staged_price"),
        ["product_id"],
    )


def stage_inline(products: DataFrame, repricing: Repricing = Repricing()) -> DataFrame:
    """Join products to their repriced rows without creating a table."""
    return join_with_staged(products, repricing.apply(products)).drop("stored_price")


def stage_and_append(
    products: Table,
    manual_rows: Sequence[Sequence] = (),
    repricing: Repricing = Repricing(),
) -> DataFrame:
    """Stage rows in a session table, append them to the products and join them back.

    The session table is materialized, so the append does not cause rows to be repriced twice.
    """
    staging_table = products.namespace.session_table(STAGED_PRODUCTS)
    try:
        _populate_staging_table(
            staging_table, repricing.apply(products.read()), manual_rows
        )
        products.insert(staging_table.read(), STAGED_PRODUCTS.columns, repeatable=True)
        return join_with_staged(products.read(), staging_table.read())
    finally:
        staging_table.drop()


def stage_in_scratch_table(
    namespace: Namespace,
    products: DataFrame,
    manual_rows: Sequence[Sequence] = (),
    repricing: Repricing = Repricing(),
) -> DataFrame:
    """Stage rows of a stored product table in a uniquely named table, then read and drop it."""
    with namespace.scratch_table(STAGED_PRODUCTS) as staging_table:
        _populate_staging_table(staging_table, repricing.apply(products), manual_rows)
        return staging_table.read()


def _populate_staging_table(
    table: Table, repriced: DataFrame, manual_rows: Sequence[Sequence]
) -> None:
    table.insert(repriced, repeatable=True)
    table.insert_values(manual_rows, STAGED_PRODUCTS.columns)
