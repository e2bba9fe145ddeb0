"""Products that are bought in the same order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products that one task pairs with as many others at a time.
BLOCK = 1000


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_name) pairs; lines without a product or an order say nothing."""
    return lines.where("order_id IS NOT NULL AND product_name IS NOT NULL").select("order_id", "product_name").distinct()


def product_pairs(products: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, orders): in how many orders two products appear together, a < b by code point.

    `products` has distinct (order_id, product_name) rows. An order of n products has n(n-1)/2
    pairs, which one task can't form for a huge order. Its products are dealt into blocks of
    about `block`, and each pair of blocks is joined on its own. Usual orders are a single block.
    """
    sizes = products.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    dealt = products.join(sizes, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_name"), F.col("_blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("_blocks") - 1)
    left = dealt.select("order_id", F.col("product_name").alias("a"), F.col("_own").alias("_i"), F.explode(every).alias("_j"))
    right = dealt.select("order_id", F.col("product_name").alias("b"), F.explode(every).alias("_i"), F.col("_own").alias("_j"))
    return left.join(right, ["order_id", "_i", "_j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders"))


def products_bought_together(lines: DataFrame, companions: int = 5, block: int = BLOCK) -> DataFrame:
    """For every product, the products most often in the same order, best first, ties by code point.

    `lines` are the order lines to count. An order counts once for a pair, however often and in
    whatever quantity it holds the two. product_orders is the number of orders with the product.
    A product that is always bought alone has no row.
    """
    products = order_products(lines)
    pairs = product_pairs(products, block)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_name"), F.col("b").alias("companion"), F.col("orders").alias("orders_together")),
        F.struct(F.col("b").alias("product_name"), F.col("a").alias("companion"), F.col("orders").alias("orders_together")),
    )))
    best = Window.partitionBy("product_name").orderBy(F.col("orders_together").desc(), "companion")
    ranked = both.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions)
    totals = products.groupBy("product_name").agg(F.count("*").alias("product_orders"))
    return ranked.join(totals, "product_name").select("product_name", "companion_rank", "companion", "orders_together", "product_orders")
