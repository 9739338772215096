"""Market basket analysis: association rules for products bought on the same invoice."""

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_remove,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tillscope.support.frames import (
    create_empty_dataframe,
    create_small_dataframe,
    union_by_name,
)
from tillscope.support.workspace import Scratch, materialize

# Above this many frequent itemsets of one size, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_ITEMSETS = 1_000_000


def association_rules(
    clean: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_baskets: int = 10,
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules as `if_products`, `then_product`, `baskets`, `confidence` and `lift`.

    A basket is the distinct products on one customer's invoice, so the catalogue bounds its size.
    An itemset is frequent if it occurs in at least a `min_support` fraction of the baskets and in
    at least `min_baskets`. Itemsets of every size are found by extending the frequent ones one
    product at a time until no extension is frequent.
    """
    invoice_key = ["customer_id", "invoice_no"]
    lines = clean.select(*invoice_key, "stock_code").dropna()
    with Scratch() as scratch:
        products = collect_set("stock_code").alias("items")
        baskets = scratch.keep(lines.groupBy(invoice_key).agg(products).select("items"))
        total = baskets.count()
        itemsets = _mine_frequent_itemsets(
            baskets, max(min_baskets, math.ceil(min_support * total)), scratch
        )
    antecedents = itemsets.toDF("if_products", "if_baskets")
    consequents = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] then_product", "baskets alone"
    )
    baskets = col("baskets")
    if_baskets = col("if_baskets")
    return (
        itemsets.withColumn("then_product", explode("items"))
        .withColumn("if_products", array_remove("items", col("then_product")))
        .join(antecedents, "if_products")
        .filter(
            baskets * min_confidence.denominator
            >= if_baskets * min_confidence.numerator
        )
        .join(consequents, "then_product")
        .withColumn("confidence", baskets / if_baskets)
        .withColumn("lift", col("confidence") * total / col("alone"))
        .select("if_products", "then_product", "baskets", "confidence", "lift")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Return the sorted `items` and support count of itemsets in at least `min_count` baskets.

    An itemset is extended only with products more frequent than its own, so it is generated once
    and its conditional baskets (the products left to try) stay small. An itemset's identical
    conditional baskets are merged into one row. Every count is a plain sum, so no task has to hold
    all the baskets of a product.
    """
    spark = baskets.sparkSession
    item_counts = baskets.select(explode("items").alias("code")).groupBy("code").count()
    # Safe to collect: the row count is at most the mean basket size divided by the minimum support.
    frequent_items = item_counts.filter(col("count") >= min_count).collect()
    if not frequent_items:
        return create_empty_dataframe(spark, "items array<string>, baskets bigint")
    frequent_items.sort(key=lambda row: (-row["count"], row.code))
    catalogue = create_small_dataframe(
        spark,
        [(product, *row) for product, row in enumerate(frequent_items)],
        f"product int, code {item_counts.schema['code'].dataType.simpleString()}, alone bigint",
    )
    levels = [
        catalogue.selectExpr(
            "bigint(product) set_id", "array(code) items", "alone baskets"
        )
    ]
    encoded = scratch.keep(
        _encode_baskets(baskets, [row.code for row in frequent_items])
    )
    conditional_baskets = _explode_products(encoded).selectExpr(
        "bigint(product) AS set_id", "rest", "baskets"
    )
    while True:
        candidates = _explode_products(conditional_baskets)
        extended = scratch.keep(
            _extend_itemsets(candidates, levels[-1], catalogue, min_count)
        )
        if not (num_itemsets := extended.count()):
            return materialize(union_by_name(*levels).drop("set_id"))
        levels.append(extended.selectExpr("grown_id AS set_id", "items", "baskets"))
        id_map = extended.select("set_id", "product", "grown_id")
        conditional_baskets = scratch.keep(
            candidates.filter("place > 0")
            .join(
                (
                    broadcast(id_map)
                    if num_itemsets <= _MAX_BROADCAST_ITEMSETS
                    else id_map
                ),
                ["set_id", "product"],
            )
            .groupBy(col("grown_id").alias("set_id"), "rest")
            .agg(F.sum("baskets").alias("baskets"))
        )


def _encode_baskets(baskets: DataFrame, codes: list[str]) -> DataFrame:
    """Encode each basket as `rest`, its sorted indices into `codes`, and count identical baskets.

    Baskets with fewer than two products in `codes` are dropped.
    """

    def encode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (batch["items"] for batch in batches):
            indices = pc.index_in(items.values, pa.array(codes, items.type.value_type))
            yield pa.record_batch(
                {"places": pa.ListArray.from_arrays(items.offsets, indices)}
            )

    return (
        baskets.mapInArrow(encode_items, "places array<int>")
        .select(sort_array(array_compact("places")).alias("rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )


def _explode_products(baskets: DataFrame) -> DataFrame:
    """Explode `rest` into `product` and its index `place`, keeping earlier products as `rest`."""
    exploded = baskets.select("*", posexplode("rest").alias("place", "product"))
    return exploded.withColumn("rest", F.slice("rest", 1, col("place")))


def _extend_itemsets(
    candidates: DataFrame, itemsets: DataFrame, catalogue: DataFrame, min_count: int
) -> DataFrame:
    """Return the frequent one-product extensions of `itemsets`, each with a new `grown_id`."""
    return (
        candidates.groupBy("set_id", "product")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_count)
        .join(itemsets.drop("baskets"), "set_id")
        .join(broadcast(catalogue), "product")
        .select(
            "set_id",
            "product",
            monotonically_increasing_id().alias("grown_id"),
            sort_array(array_append("items", col("code"))).alias("items"),
            "baskets",
        )
    )
