"""Weighted PageRank over the item co-occurrence graph, computed without materializing the item-to-item edges."""

from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets
from starloom.operators.copies import count_row_occurrences
from starloom.operators.joins import lookup, sized
from starloom.operators.star_join import Dimension, star_join
from starloom.scratch import checkpoint, counted, observe_metrics
from starloom.session import run_concurrently, estimate_partition_count

# Approximate number of targets per adjacency list row, so that a hot item or very large basket spans many tasks.
_TARGETS_PER_CHUNK = 2048
# Each zone (partition) shuffles one sum per item per iteration, so use at most one per core until they exceed this.
_ROWS_PER_ZONE = 25_000_000
_CHECKPOINT_INTERVAL = 2
_BASKET_WINDOW = "OVER (PARTITION BY zone, basket)"


def compute_item_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each connected ``item`` with its ``neighbours`` count and PageRank ``score``. The scores sum to 1.

    In each iteration, every basket sums its items' contributions (score divided by weighted degree). An item then
    receives the totals of its baskets, minus its own contributions. An iteration is therefore linear in the row count,
    regardless of basket size. The rows are partitioned once, and only the sums are shuffled.
    """
    with closing(BasketGraph(baskets)) as graph:
        uniform_score = 1 / max(graph.item_count, 1)

        def compute_scores() -> DataFrame:
            scores = graph.items.select("id", F.lit(uniform_score).alias("amount"))
            with graph.rounds() as propagate_scores:
                for iteration in range(1, iterations + 1):
                    received = propagate_scores(scores)
                    scores = received.withColumn(
                        "amount",
                        (1 - damping) * uniform_score + damping * F.col("amount"),
                    )
                    if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                        scores = checkpoint(scores)
            return scores.withColumnRenamed("amount", "score")

        scores, neighbours = run_concurrently(
            graph.items.sparkSession, [compute_scores, graph.neighbours]
        )
    return (
        graph.items.join(neighbours, "id")
        .join(scores, "id")
        .select("item", "neighbours", "score")
    )


class BasketGraph:
    """A bipartite graph of multi-item baskets and their items, with integer ids. Close it to release its cache.

    A regular basket is stored in a single partition (its ``zone``), so its total is computed without a shuffle. A large
    basket is a separate aggregation node (a ``pool``) with a negative id, and its rows span many tasks.

    Attributes:
        items: each ``item`` with its ``id``, its weighted degree (``strength``), the ``zones`` of its regular
            baskets and its number of large ``baskets``.
        zoned: one row per regular basket and item.
        edges: one row per large basket and item.
    """

    def __init__(self, baskets: Baskets):
        def num_chunks_expr(count_col: str) -> str:
            return f"int({count_col} DIV {_TARGETS_PER_CHUNK} + 1)"

        spark = baskets.members.sparkSession
        self._has_large = baskets.has_large
        items = baskets.members.groupBy("item").agg(
            F.expr("count(*) AS rows"),
            F.expr("count(size) AS baskets"),
            F.expr("sum(size - 1) AS in_large"),
        )
        items, metrics = observe_metrics(
            items,
            ordinary="coalesce(sum(rows - baskets), 0)",
            large="coalesce(sum(baskets), 0)",
        )
        items = items.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"{num_chunks_expr('baskets')} AS pieces",
        )
        items, row_counts = checkpoint(items), metrics.get
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            estimate_partition_count(spark, row_counts["ordinary"]),
        )
        self._zones = max(parallelism, row_counts["ordinary"] // _ROWS_PER_ZONE + 1)
        self._partitions = estimate_partition_count(spark, row_counts["large"])

        item_ids = Dimension(sized(items.select("item", "id")), "item")
        self.zoned = (
            star_join(baskets.members.filter("size IS NULL"), [item_ids])
            .selectExpr(
                f"int(pmod(xxhash64(basket), {self._zones})) AS zone", "basket", "id"
            )
            .repartitionById(self._zones, "zone")
            .selectExpr("*", f"int(count(*) {_BASKET_WINDOW}) - 1 AS others")
            .filter("others > 0")
            .persist()
        )
        zone_stats = self.zoned.groupBy("zone", "id").agg(
            F.sum("others").alias("others")
        )
        zone_stats = zone_stats.groupBy("id").agg(
            F.sum("others").alias("others"), F.collect_list("zone").alias("zones")
        )
        strength = "coalesce(others, 0) + coalesce(in_large, 0) AS strength"
        nodes = items.join(zone_stats, "id", "left").selectExpr(
            "item", "id", "zones", "baskets", "pieces", strength
        )
        self.items, self.item_count = counted(nodes.filter("strength > 0"))

        if self._has_large:
            large_members = baskets.members.filter("size IS NOT NULL")
            large_baskets = large_members.select("basket", "size").distinct()
            node_exprs = [
                "~monotonically_increasing_id() AS pool",
                f"{num_chunks_expr('size')} AS pool_pieces",
            ]
            edges = lookup(
                large_members,
                sized(large_baskets.selectExpr("basket", *node_exprs)),
                "basket",
                spread_by=["item"],
            )
            item_ids = sized(items.filter("baskets > 0").select("item", "id", "pieces"))
            edges = lookup(
                edges, item_ids, "item", skew_like=large_members, spread_by=["pool"]
            )
            self.edges = checkpoint(edges.select("id", "pieces", "pool", "pool_pieces"))
        else:
            self.edges = spark.range(0).selectExpr(
                "id", "1 AS pieces", "id AS pool", "1 AS pool_pieces"
            )

    def close(self) -> None:
        """Unpersist the cached rows."""
        self.zoned.unpersist()

    def offers(self) -> DataFrame:
        """Return weighted edges from items to large-basket nodes, plus a self-loop for each of those items."""
        edges = self.edges.selectExpr("id", "pieces", "1D", "pool", "pool_pieces")
        return edges.union(
            self.items.filter("baskets > 0").selectExpr("id", "pieces", "1D", "id", "1")
        )

    def returns(self) -> DataFrame:
        """Return weighted edges from large-basket nodes to items. Self-loops subtract each item's own contributions."""
        edges = self.edges.selectExpr("pool", "pool_pieces", "1D", "id", "pieces")
        return edges.union(
            self.items.filter("baskets > 0").selectExpr(
                "id", "1", "-double(baskets)", "id", "pieces"
            )
        )

    @contextmanager
    def rounds(self) -> Iterator:
        """Yield a function that splits each ``id``'s ``amount`` among its neighbours by edge weight and sums by id."""
        with ExitStack() as stack:
            routes = (
                self.items.select("id", "strength", "zones", "pieces")
                .repartition(self._zones, "id")
                .persist()
            )
            stack.callback(routes.unpersist)
            routes.count()
            edge_dfs = [self.offers(), self.returns()] if self._has_large else []
            propagators = [
                stack.enter_context(_make_propagator(edges, self._partitions))
                for edges in edge_dfs
            ]

            def propagate_scores(scores: DataFrame) -> DataFrame:
                contribs = routes.join(
                    scores.repartition(self._zones, "id").hint("shuffle_hash"), "id"
                )
                contribs = contribs.withColumn("amount", F.expr("amount / strength"))
                messages = contribs.selectExpr(
                    "explode(zones) AS zone", "id", "amount"
                ).repartitionById(self._zones, "zone")
                joined = self.zoned.join(messages.hint("shuffle_hash"), ["zone", "id"])
                received = joined.selectExpr(
                    "id", f"sum(amount) {_BASKET_WINDOW} - amount AS amount"
                )
                if propagators:
                    send_to_baskets, send_to_items = propagators
                    from_large = send_to_items(
                        send_to_baskets(
                            contribs.selectExpr("id AS node", "pieces", "amount")
                        )
                    )
                    received = received.union(from_large.select("node", "amount"))
                return received.groupBy("id").agg(F.sum("amount").alias("amount"))

            yield propagate_scores

    def neighbours(self) -> DataFrame:
        """Return each item's ``id`` and the number of distinct other items it shares a basket with.

        Regular baskets are expanded into pairs. Large baskets are unioned as bitmaps (64 ids per word), once for each
        group of items that belong to the same large baskets. A group is identified by a signature made of two
        independent 64-bit hashes of those baskets.
        """
        pairs = self.zoned.selectExpr("id", f"collect_list(id) {_BASKET_WINDOW} AS ids")
        pairs = count_row_occurrences(
            pairs.selectExpr("id AS a", "explode(ids) AS b").filter("a < b"), "baskets"
        )
        edges = pairs.selectExpr("stack(2, a, b, b, a) AS (id, other)")
        partial_counts = (
            self._with_large_baskets(edges)
            if self._has_large
            else edges.selectExpr("id", "1L AS reached")
        )
        return checkpoint(
            partial_counts.groupBy("id").agg(F.sum("reached").alias("neighbours"))
        )

    def _with_large_baskets(self, regular_edges: DataFrame) -> DataFrame:
        """Return partial counts (``reached``) that sum to each ``id``'s distinct neighbours across all baskets."""
        bitmaps = self.edges.groupBy("pool", F.expr("id DIV 64 AS word"))
        bitmaps = bitmaps.agg(F.expr("bit_or(shiftleft(1L, int(id % 64))) AS bits"))
        large_edges = self.edges.select("id", "pool")
        signature = F.expr(
            "struct(bit_xor(xxhash64(pool)), bit_xor(xxhash64(1, pool))) AS kind"
        )
        signatures = sized(large_edges.groupBy("id").agg(signature))
        group_baskets = (
            lookup(large_edges, signatures, "id", spread_by=["pool"])
            .select("kind", "pool")
            .distinct()
        )
        joined_bitmaps = lookup(
            group_baskets, bitmaps, "pool", "inner", spread_by=["kind"]
        )
        group_bitmaps = sized(
            joined_bitmaps.groupBy("kind", "word").agg(F.bit_or("bits").alias("bits"))
        )
        group_counts = group_bitmaps.rows.groupBy("kind").agg(
            F.expr("sum(bit_count(bits)) - 1 AS reached")
        )

        if not (signatures.small and group_bitmaps.small):
            # Shuffle joins sample their input first, so checkpoint to avoid recomputing it.
            regular_edges = checkpoint(regular_edges)
        regular_edges = lookup(
            regular_edges, signatures, "id", spread_by=["other"]
        ).selectExpr("*", "other DIV 64 AS word")
        joined_edges = lookup(
            regular_edges, group_bitmaps, ["kind", "word"], spread_by=["id", "other"]
        )
        return joined_edges.selectExpr(
            "id", "1L - coalesce(getbit(bits, int(other % 64)), 0) AS reached"
        ).union(
            lookup(
                signatures.rows, sized(group_counts), "kind", spread_by=["id"]
            ).select("id", "reached")
        )


@contextmanager
def _make_propagator(steps: DataFrame, partitions: int) -> Iterator:
    """Yield a function that sends each ``node``'s weighted ``amount`` along the edges in ``steps``, summed by target."""
    adjacency_lists = (
        steps.toDF("node", "pieces", "weight", "target", "target_pieces")
        .selectExpr("*", "int(pmod(xxhash64(target), pieces)) AS piece")
        .repartition(partitions, "node", "piece")
        .groupBy("node", "piece", "weight")
        .agg(
            F.expr(
                "collect_list(struct(target AS node, target_pieces AS pieces)) AS targets"
            )
        )
        .persist()
    )

    def propagate(amounts: DataFrame) -> DataFrame:
        replicated = amounts.selectExpr(
            "node", "amount", "explode(sequence(0, pieces - 1)) AS piece"
        )
        return (
            adjacency_lists.join(
                replicated.repartition(partitions, "node", "piece").hint(
                    "shuffle_hash"
                ),
                ["node", "piece"],
            )
            .selectExpr("weight * amount AS amount", "inline(targets)")
            .groupBy("node", "pieces")
            .agg(F.sum("amount").alias("amount"))
        )

    try:
        # Materialize the cache so the planner knows its partitioning.
        adjacency_lists.count()
        yield propagate
    finally:
        adjacency_lists.unpersist()
