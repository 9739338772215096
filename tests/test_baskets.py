"""Test association rules on large baskets and itemsets against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

from tillscope.ml.baskets import association_rules
from tillscope.support.frames import create_small_dataframe


def mine_rules(spark, baskets, **options):
    rows = [
        (1, str(invoice_no), code)
        for invoice_no, codes in enumerate(baskets)
        for code in codes
    ]
    lines = create_small_dataframe(
        spark, rows, "customer_id long, invoice_no string, stock_code string"
    )
    rules = association_rules(lines, **options).collect()
    return sorted(
        (tuple(rule.if_products), rule.then_product, rule.baskets) for rule in rules
    )


def test_large_baskets_are_not_shuffled_to_every_task(spark, as_if_large, shuffled_by):
    rng = random.Random(0)
    codes = [f"c{i}" for i in range(150)]
    baskets = [rng.sample(codes, 40) for _ in range(1500)] + [["cup", "saucer"]] * 300
    rules, shuffle_size = shuffled_by(
        lambda: mine_rules(spark, baskets, min_baskets=300)
    )
    assert rules == [(("cup",), "saucer", 300), (("saucer",), "cup", 300)]
    assert shuffle_size < 30 * sum(map(len, baskets))


def test_itemsets_of_every_size_are_counted_exactly(spark, as_if_large):
    rng = random.Random(1)
    baskets = [sorted(rng.sample("abcdefghiA", rng.randint(1, 6))) for _ in range(200)]
    baskets += ["abcdefg"] * 10
    itemset_groups = (
        combinations(basket, size + 1)
        for basket in baskets
        for size in range(len(basket))
    )
    counts = Counter(itemset for group in itemset_groups for itemset in group)
    expected = [
        (antecedent, *set(itemset).difference(antecedent), count)
        for itemset, count in counts.items()
        for antecedent in combinations(itemset, len(itemset) - 1)
        if antecedent and count >= 10 and 5 * count >= counts[antecedent]
    ]
    assert mine_rules(spark, baskets) == sorted(expected)


def test_single_item_baskets_produce_no_rules(spark):
    assert mine_rules(spark, ["a", "b"] * 10) == []
