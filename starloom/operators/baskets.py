"""Exact item co-occurrence counts for skewed data, where a single basket may hold a large share of all rows.

Pairs are pruned with a prefix filter. Order the baskets by descending size. If two items share ``t`` baskets, the
last of these is preceded by at least ``t - 1`` other baskets of each item. Each item can therefore defer its
``t - 1`` largest baskets, and every frequent pair still co-occurs in a basket that neither item has deferred.
Deferred entries are never expanded into pairs; they are only probed for the candidate pairs already found.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, sized
from starloom.operators.ranking import top_n_per_key
from starloom.operators.stacking import union_all
from starloom.scratch import checkpoint, counted, observe_metrics

# Baskets up to this size are paired in a single block. Affects performance only, not results.
MAX_REGULAR_BASKET_SIZE = 128


class Baskets:
    """The distinct items of each basket. Rows with a null basket or item are ignored.

    Attributes:
        members: one row per ``basket`` and ``item``; ``size`` is the basket size for large baskets, otherwise null.
        count: the number of baskets.
        has_large: whether any basket is large, i.e. has more than ``max_regular_size`` items.
    """

    def __init__(
        self,
        df: DataFrame,
        basket: str,
        item: str,
        max_regular_size: int = MAX_REGULAR_BASKET_SIZE,
    ):
        members = checkpoint(
            df.select(basket, item).toDF("basket", "item").dropna().distinct()
        )
        is_large = f"size > {max_regular_size}"
        sizes, metrics = observe_metrics(
            _count_basket_sizes(members),
            baskets="count(*)",
            large=f"count_if({is_large})",
        )
        self.members = lookup(
            members, sized(sizes.filter(is_large)), "basket", spread_by=["item"]
        )
        self.count = metrics.get["baskets"]
        self.has_large = metrics.get["large"] > 0
        self._ordinary_size = max_regular_size

    def meetings(self, min_support: int) -> DataFrame:
        """Return co-occurrences ``(basket, a, b)`` with a < b, complete for every pair that meets ``min_support``."""
        regular = self.members.filter("size IS NULL").selectExpr(
            "basket", "item", "1L AS blocks"
        )
        if not self.has_large:
            return _generate_pairs(regular)
        large = checkpoint(self.members.filter("size IS NOT NULL"))
        deferred = top_n_per_key(
            large, ["item"], [F.desc("size"), "basket"], min_support - 1
        ).drop("size")
        large = checkpoint(
            large.join(deferred, ["basket", "item"], "left").withColumn(
                "aside", F.isnotnull("place")
            )
        )
        retained = large.filter("NOT aside").select("basket", "item")
        blocks = _count_basket_sizes(retained).select(
            "basket", F.ceil(F.col("size") / self._ordinary_size).alias("blocks")
        )
        pairs = checkpoint(
            _generate_pairs(
                regular.union(
                    lookup(retained, sized(blocks), "basket", spread_by=["item"])
                )
            )
        )
        return pairs.union(
            _count_deferred_cooccurrences(pairs.select("a", "b").distinct(), large)
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs in at least ``min_support`` baskets, with each item's support and the ``baskets`` count."""
        pairs = (
            self.meetings(min_support)
            .groupBy("a", "b")
            .count()
            .filter(f"count >= {min_support}")
        )
        pairs = result = checkpoint(pairs.toDF("item_a", "item_b", "baskets"))
        supports = sized(
            self.members.groupBy("item").agg(F.count("*").alias("support"))
        )
        for side in "ab":
            result = lookup(
                result,
                supports,
                {f"item_{side}": "item"},
                skew_like=pairs,
                spread_by=["item_a", "item_b"],
            )
            result = result.withColumnRenamed("support", f"support_{side}")
        return result.select("item_a", "item_b", "support_a", "support_b", "baskets")

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return each sorted set of two or more ``items`` whose ``baskets`` count is at least ``min_support``.

        Itemsets grow by one item per pass, as in Eclat (Zaki 2000). Each candidate combines two frequent itemsets that
        differ only in their last item, so each pass is a frequent-pair search over the previous pass's itemsets.
        """

        def find_frequent_itemsets(occurrences: DataFrame) -> tuple[DataFrame, int]:
            counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
            return counted(counts.filter(f"baskets >= {min_support}"))

        occurrences = self.members.selectExpr("basket", "array(item) AS items")
        itemsets, itemset_count = find_frequent_itemsets(occurrences)
        levels = [itemsets]
        # A frequent itemset of size k + 1 requires at least k + 1 frequent itemsets of size k.
        while itemset_count > len(levels):
            by_prefix = lookup(
                occurrences,
                itemsets.select("items"),
                "items",
                "semi",
                spread_by=["basket"],
            ).selectExpr(
                "struct(basket, slice(items, 1, size(items) - 1) AS prefix) AS family",
                "items",
            )
            pairs = Baskets(by_prefix, "family", "items", self._ordinary_size).meetings(
                min_support
            )
            occurrences = checkpoint(
                pairs.selectExpr(
                    "basket.basket", "array_append(a, element_at(b, -1)) AS items"
                )
            )
            itemsets, itemset_count = find_frequent_itemsets(occurrences)
            levels.append(itemsets)
        return union_all(levels).filter("size(items) > 1")


def _count_basket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("basket").agg(F.count("*").alias("size"))


def _generate_pairs(members: DataFrame) -> DataFrame:
    """Generate each basket's item pairs. Items are hashed into ``blocks``, and each block pair is a separate group."""
    return (
        members.selectExpr(
            "basket",
            "struct(item, pmod(xxhash64(item), blocks) AS block) AS entry",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(entry.block, other) AS low",
            "greatest(entry.block, other) AS high",
        )
        .groupBy("basket", "low", "high")
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr(
            "basket",
            "low = high AS one_block",
            "entries",
            "posexplode(entries) AS (index, a)",
        )
        .selectExpr(
            "basket",
            "one_block",
            "a",
            "explode(slice(entries, index + 2, size(entries))) AS b",
        )
        .filter("one_block OR a.block != b.block")
        .selectExpr("basket", "a.item AS a", "b.item AS b")
    )


def _count_deferred_cooccurrences(
    pairs: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Return the co-occurrences of ``pairs`` in large baskets that one or both items deferred (flagged ``aside``)."""
    directed = pairs.selectExpr("stack(2, a, b, b, a) AS (item, other)")
    probes = lookup(
        directed,
        large_members.filter("aside").select("item", "basket"),
        "item",
        "inner",
        spread_by=["other"],
    )
    others = sized(
        large_members.selectExpr("basket", "item AS other", "aside AS by_both")
    )
    hits = lookup(
        probes, others, ["basket", "other"], "inner", spread_by=["item"]
    ).filter("NOT by_both OR item < other")
    return hits.selectExpr(
        "basket", "least(item, other) AS a", "greatest(item, other) AS b"
    )
