"""Cross-sell queries over the invoice upload: which product to offer to which customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import cross_sell as X
from salescope.plans.ledgers import invoice_ledger
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, cross_sell_sql, invoice_ledger_sql


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products of the clean ledger and whether cross-sell can run."""
    return X.distinct_products(invoice_ledger(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 products with most sales lines."""
    return X.top_products(X.product_line_counts(invoice_ledger(spark, data_dir)))


def top_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines of the top 50 products, all ledger columns."""
    ledger = invoice_ledger(spark, data_dir)
    return X.top_product_sales(ledger, X.top_products(X.product_line_counts(ledger))).select(ledger.columns)


def customer_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and top-product pairs."""
    return X.CrossSell(invoice_ledger(spark, data_dir)).basket()


def purchase_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer by top-product matrix of line counts."""
    ledger = invoice_ledger(spark, data_dir)
    return X.purchase_crosstab(ledger, X.top_products(X.product_line_counts(ledger)))


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers shared by every ordered pair of top products."""
    return X.CrossSell(invoice_ledger(spark, data_dir)).cooccurrence().select("product_a", "product_b", "shared_customers")


def best_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top product's most shared other product."""
    return X.CrossSell(invoice_ledger(spark, data_dir)).partners().select("product", "partner", "shared_customers", "buyers")


def cross_sell_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer of a product who never bought its best partner."""
    return X.CrossSell(invoice_ledger(spark, data_dir)).targets()


def cross_sell_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: likely need, missed buyers and three sample targets."""
    return X.CrossSell(invoice_ledger(spark, data_dir)).opportunities()


def cross_sell_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell between product categories, the product role bound to the category."""
    return X.CrossSell(invoice_ledger(spark, data_dir, product="Product_Category")).opportunities()


DISTINCT_PRODUCTS_SQL = f"""SELECT count(DISTINCT product)::BIGINT AS distinct_products, count(DISTINCT product) >= 2 AS eligible
FROM ({CLEAN_INVOICE_LEDGER_SQL})"""

_CS = cross_sell_sql(CLEAN_INVOICE_LEDGER_SQL)
_CS_CATEGORY = cross_sell_sql(invoice_ledger_sql(product_column="Product_Category"))

TOP_PRODUCTS_SQL = _CS + "\nSELECT rank, product, line_count FROM top"

TOP_PRODUCT_SALES_SQL = _CS + """
SELECT ts, customer, product, amount, Invoice_ID, Quantity, Upload_ID FROM ledger WHERE product IN (SELECT product FROM top)"""

CUSTOMER_BASKET_SQL = _CS + "\nSELECT customer, product FROM basket"

PRODUCT_COOCCURRENCE_SQL = _CS + "\nSELECT product_a, product_b, shared_customers FROM cooc"

BEST_PARTNER_SQL = _CS + "\nSELECT product, partner, shared_customers, buyers FROM bp"

CROSS_SELL_TARGETS_SQL = _CS + "\nSELECT product, partner, customer FROM targets"

_OPPORTUNITIES = """
SELECT (row_number() OVER (ORDER BY missed_opportunities DESC, customer_bought))::INTEGER AS rank,
  customer_bought, likely_needs, missed_opportunities, target_customers FROM opp"""

CROSS_SELL_OPPORTUNITIES_SQL = _CS + _OPPORTUNITIES

CROSS_SELL_BY_CATEGORY_SQL = _CS_CATEGORY + _OPPORTUNITIES
