"""Cross-sell: which product to offer to which customers.

The products considered are the top ``n`` by sales-line count (a bounded list, so it is
broadcast). Each customer's whole-history basket over those products is one bitmask per
64 products, built by an algebraic ``bit_or`` aggregate (a hot customer is combined
map-side). Pair counts are then a Gram matrix: for each product a customer holds, the
customer's mask adds one to every product it also holds. No customer's product pairs are
ever emitted as rows, and customers with the same basket are counted once with a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.storage import remove_folder, stored_table

TOP_N = 50
SAMPLE_SIZE = 3


def distinct_products(ledger: DataFrame) -> DataFrame:
    """Exact count of distinct non-null products and whether cross-sell can run."""
    return ledger.agg(F.count_distinct("product").alias("distinct_products")).select(
        "distinct_products", (F.col("distinct_products") >= 2).alias("eligible")
    )


def product_line_counts(ledger: DataFrame) -> DataFrame:
    """Sales lines per non-null product, rows without a customer included."""
    return ledger.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("line_count"))


def pair_line_counts(ledger: DataFrame) -> DataFrame:
    """Sales lines per (customer, product) with a product; customer may be null."""
    return ledger.where(F.col("product").isNotNull()).groupBy("customer", "product").agg(F.count(F.lit(1)).alias("lines"))


def top_products(line_counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n products with most lines (ties to the smaller product text), ranked from 1."""
    order = [F.desc("line_count"), F.asc("product")]
    top = line_counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "product", "line_count")


def top_product_sales(ledger: DataFrame, top: DataFrame) -> DataFrame:
    """The ledger lines whose product is among the top products."""
    return ledger.join(F.broadcast(top.select("product")), "product", "left_semi")


def _words(n: int) -> int:
    return max(1, (n + 63) // 64)


def _bit(words: list[Column], idx: Column) -> Column:
    """1 when product index ``idx`` is set in the mask words, else 0."""
    word = words[0] if len(words) == 1 else F.element_at(F.array(*words), (idx / 64).cast("int") + 1)
    return F.call_function("shiftrightunsigned", word, (idx % 64).cast("int")).bitwiseAND(F.lit(1))


def customer_masks(ledger: DataFrame, top: DataFrame, n: int = TOP_N) -> DataFrame:
    """One row per customer who bought a top product: bitmask words ``m0..`` with bit i
    set when the customer ever bought the product ranked i + 1."""
    idx = top.select("product", (F.col("rank") - 1).alias("idx"))
    lines = ledger.where(F.col("customer").isNotNull()).join(F.broadcast(idx), "product")
    masks = [
        F.bit_or(F.when((F.col("idx") / 64).cast("int") == w, F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("idx") % 64).cast("int")))
                 .otherwise(F.lit(0).cast("long"))).alias(f"m{w}")
        for w in range(_words(n))
    ]
    return lines.groupBy("customer").agg(*masks)


def _set_bits(words: list[Column], n: int) -> Column:
    return F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: _bit(words, i) == 1)


def customer_basket(masks: DataFrame, top: DataFrame, n: int = TOP_N) -> DataFrame:
    """Distinct (customer, product) pairs of top products, from the masks."""
    words = [F.col(f"m{w}") for w in range(_words(n))]
    idx = top.select("product", (F.col("rank") - 1).alias("idx"))
    exploded = masks.select("customer", F.explode(_set_bits(words, n)).alias("idx"))
    return exploded.join(F.broadcast(idx), "idx").select("customer", "product")


def product_cooccurrence(masks: DataFrame, top: DataFrame, n: int = TOP_N) -> DataFrame:
    """Customers holding both products, for every ordered pair of basket products,
    including the diagonal (a product's buyer count) and zero pairs."""
    wcols = [f"m{w}" for w in range(_words(n))]
    words = [F.col(c) for c in wcols]
    weighted = masks.groupBy(*wcols).agg(F.count(F.lit(1)).alias("weight"))
    rows = weighted.select(*wcols, "weight", F.explode(_set_bits(words, n)).alias("a"))
    sums = rows.groupBy("a").agg(
        F.array(*[F.sum(_bit(words, F.lit(b)) * F.col("weight")) for b in range(n)]).alias("shared")
    )
    pairs = sums.select("a", F.posexplode("shared").alias("b", "shared_customers"))
    idx = top.select("product", (F.col("rank") - 1).alias("idx"))
    present = sums.select(F.col("a").alias("b"))
    return (
        pairs.join(present, "b", "left_semi")
        .join(F.broadcast(idx.withColumnRenamed("product", "product_a")), F.col("a") == F.col("idx"))
        .drop("idx")
        .join(F.broadcast(idx.withColumnRenamed("product", "product_b")), F.col("b") == F.col("idx"))
        .select("product_a", "product_b", F.col("shared_customers").cast("long"), "a", "b")
    )


def best_partner(cooccurrence: DataFrame) -> DataFrame:
    """For each product, the other product sharing most customers (ties to the smaller
    product text), the number shared and the product's buyer count."""
    off = cooccurrence.where(F.col("a") != F.col("b"))
    best = off.groupBy("product_a", "a").agg(
        F.min(F.struct((-F.col("shared_customers")).alias("neg"), F.col("product_b"), F.col("b"))).alias("best")
    )
    buyers = cooccurrence.where(F.col("a") == F.col("b")).select("a", F.col("shared_customers").alias("buyers"))
    return best.join(buyers, "a").select(
        F.col("product_a").alias("product"),
        F.col("best.product_b").alias("partner"),
        (-F.col("best.neg")).alias("shared_customers"),
        "buyers",
        "a",
        F.col("best.b").alias("partner_idx"),
    )


def cross_sell_targets(masks: DataFrame, partners: DataFrame, n: int = TOP_N) -> DataFrame:
    """Every (product, partner, customer) where the customer bought the product but
    never its best partner."""
    words = [F.col(f"m{w}") for w in range(_words(n))]
    rows = masks.select("customer", *words, F.explode(_set_bits(words, n)).alias("a"))
    return (
        rows.join(F.broadcast(partners.select("a", "product", "partner", "partner_idx")), "a")
        .where(_bit(words, F.col("partner_idx")) == 0)
        .select("product", "partner", "customer")
    )


def cross_sell_opportunities(partners: DataFrame, targets: DataFrame, sample: int = SAMPLE_SIZE) -> DataFrame:
    """Per product with targets: its likely need, the number of buyers lacking it and the
    first ``sample`` target customers in ascending order, largest gap first.

    The sample is a per-product top-k, which Spark evaluates partially before the
    shuffle, so a product with millions of targets sends only k rows per task.
    """
    first = Window.partitionBy("product").orderBy("customer")
    names = (
        targets.withColumn("_k", F.row_number().over(first))
        .where(F.col("_k") <= sample)
        .groupBy("product")
        .agg(F.array_join(F.array_sort(F.collect_list(F.col("customer").cast("string"))), ", ").alias("target_customers"))
    )
    rows = partners.select(
        F.col("product").alias("customer_bought"),
        F.col("partner").alias("likely_needs"),
        (F.col("buyers") - F.col("shared_customers")).alias("missed_opportunities"),
        "product",
    ).where(F.col("missed_opportunities") > 0)
    order = [F.desc("missed_opportunities"), F.asc("customer_bought")]
    return rows.join(names, "product").select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_bought", "likely_needs", "missed_opportunities", "target_customers",
    )


def purchase_crosstab(ledger: DataFrame, top: DataFrame) -> DataFrame:
    """Wide customer x top-product matrix of sales-line counts, zero-filled. The pivot
    values are the top products (a list bounded by their number)."""
    products = [r["product"] for r in top.orderBy("rank").select("product").collect()]
    names, taken = [], {"customer"}
    for product in products:  # column names that differ only in case would clash
        name, n = product, 1
        while name.lower() in taken:
            n += 1
            name = f"{product} ({n})"
        taken.add(name.lower())
        names.append(name)
    lines = ledger.where(F.col("customer").isNotNull() & F.col("product").isin(products))
    counts = [F.count_if(F.col("product") == F.lit(p)).alias(name) for p, name in zip(products, names)]
    return lines.groupBy("customer").agg(*counts) if counts else lines.select("customer").distinct()


class CrossSell:
    """The cross-sell steps over one ledger. The top list, the customer masks and the best
    partners are each read by several later steps, so each is computed once and stored
    (lineage cut) when first needed; the first two are small per product or per
    customer, the last is bounded by the number of top products."""

    def __init__(self, ledger: DataFrame, n: int = TOP_N, line_counts: DataFrame | None = None,
                 masks_from: DataFrame | None = None, store: bool = True):
        self.n = n
        self.store = store
        self.stored: list[str] = []
        if line_counts is None and masks_from is None:
            # One pass over the ledger: line counts per (customer, product), the
            # customerless lines as one more group; both the product ranking and the
            # baskets are derived from this table, which is no larger than the ledger.
            masks_from = self._keep(pair_line_counts(ledger), "cross_sell_pairs")
            line_counts = masks_from.groupBy("product").agg(F.sum("lines").alias("line_count"))
        counts = line_counts if line_counts is not None else product_line_counts(ledger)
        self.top = self._keep(top_products(counts, n), "cross_sell_top")
        self.masks = self._keep(customer_masks(masks_from if masks_from is not None else ledger, self.top, n), "cross_sell_masks")
        self._partners: DataFrame | None = None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.store:
            return df
        table, path = stored_table(df, name)
        self.stored.append(path)
        return table

    def release(self) -> None:
        """Delete the intermediates this object stored. Call only after every result
        that reads them has been written."""
        for path in self.stored:
            remove_folder(self.top.sparkSession, path)
        self.stored = []

    def basket(self) -> DataFrame:
        return customer_basket(self.masks, self.top, self.n)

    def cooccurrence(self) -> DataFrame:
        return product_cooccurrence(self.masks, self.top, self.n)

    def partners(self) -> DataFrame:
        if self._partners is None:
            self._partners = self._keep(best_partner(self.cooccurrence()), "cross_sell_partners")
        return self._partners

    def targets(self) -> DataFrame:
        return cross_sell_targets(self.masks, self.partners(), self.n)

    def opportunities(self) -> DataFrame:
        return cross_sell_opportunities(self.partners(), self.targets())
