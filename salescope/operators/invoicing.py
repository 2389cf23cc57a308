"""Invoicing: price confirmed order lines from the catalog and shape them as invoices.

The catalog is joined without a broadcast hint: Spark broadcasts it when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join beyond that, so a catalog that grows stays safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_amount

DISCOUNT_ABOVE = 50
DISCOUNT_RATE = "0.9"
PAYMENT_TERMS = "Net30"

REJECT_REASONS = ("missing_date", "unknown_sku", "missing_price", "bad_quantity")


def catalog_lookup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order line, repeats included, with category and list price of its SKU;
    both null when the SKU is null or not in the catalog. Never drops or multiplies lines
    (the catalog's SKU_ID is unique)."""
    cat = catalog.select("SKU_ID", "Product_Category", "List_Price")
    return lines.join(cat, "SKU_ID", "left")


def volume_unit_price(list_price: Column, quantity: Column, above: int = DISCOUNT_ABOVE, rate: str = DISCOUNT_RATE) -> Column:
    """List price, times the discount rate when quantity is strictly above the threshold;
    null without a quantity; exact decimal arithmetic."""
    discounted = list_price * F.lit(rate).cast("decimal(2,1)")
    return F.when(quantity > F.lit(above), discounted).when(quantity.isNotNull(), list_price)


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (Order_ID, Line_No); rows equal in those are copies of each other."""
    return lines.dropDuplicates(["Order_ID", "Line_No"])


def price_order_lines(lines: DataFrame, catalog: DataFrame, above: int = DISCOUNT_ABOVE) -> DataFrame:
    """Priced distinct order lines: unit price after the volume discount and the line
    total rounded half away from zero to the cent; null without price or quantity."""
    priced = catalog_lookup(distinct_order_lines(lines), catalog)
    unit = volume_unit_price(F.col("List_Price"), F.col("Quantity"), above).cast("decimal(15,3)")
    total = F.round(F.col("Quantity").cast("decimal(10,0)") * unit, 2).cast("decimal(18,2)")
    return priced.select("*", unit.alias("unit_price"), total.alias("line_total"))


def reject_reason(known_sku: Column) -> Column:
    """The first reason that stops a priced line from being invoiced, else null."""
    return (
        F.when(F.col("Order_Date").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("SKU_ID").isNull() | ~known_sku, F.lit(REJECT_REASONS[1]))
        .when(F.col("List_Price").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("Quantity").isNull() | (F.col("Quantity") < 1), F.lit(REJECT_REASONS[3]))
    )


def priced_with_reasons(lines: DataFrame, catalog: DataFrame, above: int = DISCOUNT_ABOVE) -> DataFrame:
    """Priced distinct lines with the reject reason (null for lines that can be invoiced)."""
    cat = catalog.select("SKU_ID", "Product_Category", "List_Price", F.lit(True).alias("_known"))
    priced = distinct_order_lines(lines).join(cat, "SKU_ID", "left")
    unit = volume_unit_price(F.col("List_Price"), F.col("Quantity"), above).cast("decimal(15,3)")
    total = F.round(F.col("Quantity").cast("decimal(10,0)") * unit, 2).cast("decimal(18,2)")
    return priced.select(
        "*", unit.alias("unit_price"), total.alias("line_total"),
        reject_reason(F.coalesce(F.col("_known"), F.lit(False))).alias("reason"),
    ).drop("_known")


def order_line_rejects(priced: DataFrame) -> DataFrame:
    """Distinct order lines that cannot be invoiced, with the first reason."""
    return priced.where(F.col("reason").isNotNull()).select("Order_ID", "Line_No", "SKU_ID", "Quantity", "reason")


def invoice_lines(priced: DataFrame, terms: str = PAYMENT_TERMS) -> DataFrame:
    """Invoiceable lines in the nine-column invoice layout. All lines of an order share
    the invoice ID ``INV-<year>-<order number, at least five digits>``."""
    ok = priced.where(F.col("reason").isNull())
    return ok.select(
        F.format_string("INV-%04d-%05d", F.year("Order_Date"), F.col("Order_ID")).alias("Invoice_ID"),
        "Customer_ID",
        F.date_format("Order_Date", "yyyy-MM-dd").alias("Invoice_Date"),
        "SKU_ID",
        "Product_Category",
        "Quantity",
        F.col("unit_price").alias("Unit_Price"),
        F.col("line_total").alias("Total_Revenue"),
        F.lit(terms).alias("Payment_Terms"),
    )


def invoice_price_audit(uploads: DataFrame, catalog: DataFrame, above: int = DISCOUNT_ABOVE) -> DataFrame:
    """Uploaded lines whose readable unit price differs from the catalog price after the
    volume rule, rounded half away from zero to the cent. Repeats included."""
    cat = catalog.where(F.col("List_Price").isNotNull()).select("SKU_ID", "List_Price")
    rows = uploads.where(F.col("Quantity").isNotNull()).select(
        "Invoice_ID", "SKU_ID", "Quantity", "Unit_Price", "Upload_ID", parse_amount(F.col("Unit_Price")).alias("_read")
    ).where(F.col("_read").isNotNull())
    expected = F.round(volume_unit_price(F.col("List_Price"), F.col("Quantity"), above), 2).cast("decimal(14,2)")
    return (
        rows.join(cat, "SKU_ID")
        .select("Invoice_ID", "SKU_ID", "Quantity", "Unit_Price", expected.alias("expected_unit_price"), "Upload_ID", "_read")
        .where(F.col("_read") != F.col("expected_unit_price"))
        .drop("_read")
    )
