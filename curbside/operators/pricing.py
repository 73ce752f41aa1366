"""Pricing rules: line totals from menu prices, plus tax and tip on the subtotal."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from curbside.schemas import MONEY_TOTAL

# The rates charged on an order's subtotal.
TAX_RATE = Decimal("0.085")
WALKUP_TIP_RATE = Decimal("0.05")
TIP_RATE = Decimal("0.10")


def tax_due() -> Column:
    """Compute the tax on `subtotal`, rounded to cents (half away from zero)."""
    return F.round(col("subtotal") * TAX_RATE, 2)


def tip_due() -> Column:
    """Compute the tip on `subtotal` by `order_channel`, rounded to cents (half away from zero)."""
    rate = when(col("order_channel") == "walkup", WALKUP_TIP_RATE).otherwise(TIP_RATE)
    return F.round(col("subtotal") * rate, 2)


def with_charges(orders: DataFrame) -> DataFrame:
    """Add `tax`, `tip` and `total` to orders that have a subtotal and a channel."""
    with_tax_and_tip = orders.withColumns({"tax": tax_due(), "tip": tip_due()})
    return with_tax_and_tip.withColumn(
        "total", col("subtotal") + col("tax") + col("tip")
    )


def priced_lines(requests: DataFrame, menu: DataFrame) -> DataFrame:
    """Explode requests into order lines with the menu name and price (null for unknown items)."""
    lines = requests.select(
        "request_id", "order_id", posexplode("order_lines").alias("position", "line")
    ).select("request_id", "order_id", "position", "line.*")
    return lines.join(menu, "menu_item_id", "left").select(
        "request_id",
        (col("position") + 1).alias("line_no"),
        "order_id",
        "order_item_id",
        "menu_item_id",
        col("item_name").alias("item_name_raw"),
        "qty",
        col("base_price").alias("unit_price"),
        (col("base_price") * col("qty")).cast(MONEY_TOTAL).alias("line_total"),
    )
