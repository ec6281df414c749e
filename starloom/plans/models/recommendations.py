"""Per-customer product recommendations.

A customer's preferences are a distribution over categories: their purchase counts, smoothed with a prior based on
overall demand. Within a category, products are weighted by recent popularity. All but the last recommendation are
safe picks, scored with a strong prior, so only a long purchase history shifts them away from the best sellers.
The last is a discovery pick, scored with a weak prior.

Both scores increase with popularity within a category, and across all categories the customer has never bought from.
The exact top products are therefore always among the first few unpurchased entries of a category ranking or the global
ranking (identified by the ``shelf`` column). A customer's purchases at the top of a ranking fit in one bitmap, so those
candidates need no join to the purchases. The search goes beyond the bitmap only for customers who have bought nearly
every product it covers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, sized
from starloom.operators.ordering import add_row_numbers
from starloom.operators.ranking import first_per_key, top_n_per_key
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.models.customers import CUTOFF
from starloom.plans.star.cleaning import VERSION_TIEBREAKERS, product_versions
from starloom.plans.star.facts import sales_lines
from starloom.scratch import checkpoint, observe_metrics
from starloom.sources.extract import read_extract

NUM_RECOMMENDATIONS = 5
HALF_LIFE_DAYS = 180
SAFE_PICK_PRIOR_WEIGHT = 1000
DISCOVERY_PRIOR_WEIGHT = 15

# Number of ranking positions covered by one bitmap.
_BITMAP_SIZE = 64
# ID of the ranking of all products. Category rankings have positive IDs.
_GLOBAL_RANKING_ID = 0
_POSITIONS_PER_ROW = 4096


def _get_weighted_purchases(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct customer-product pairs before the cutoff, weighted by exponential time decay."""
    return (
        lines.filter(f"customer_id IS NOT NULL AND order_date < DATE '{cutoff}'")
        .groupBy("customer_id", "product_number")
        .agg(
            F.expr(
                f"pow(0.5, datediff(DATE '{cutoff}', max(order_date)) / {HALF_LIFE_DAYS}) AS weight"
            )
        )
        # Integer weights make sums independent of row order; adding 1 keeps them from decaying to zero.
        .withColumn("weight", F.expr("1 + bigint(weight * 1000000)"))
    )


def _build_ranked_catalog(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return purchased catalog products with their share of total demand (``share``) and category demand (``lead``).

    ``rank`` is the global popularity rank and ``position`` is the rank within the category ranking identified by
    ``shelf``. Both are zero-based.
    """
    latest_versions = first_per_key(
        versions, ["prd_key"], [F.desc_nulls_last("prd_start_dt"), *VERSION_TIEBREAKERS]
    )
    demand = purchases.groupBy("product_number").agg(F.sum("weight").alias("demand"))
    demand = demand.join(
        latest_versions.selectExpr("prd_key AS product_number", "cat_id").hint("merge"),
        "product_number",
    )
    demand, observation = observe_metrics(demand, all="coalesce(sum(demand), 1)")
    ranked = add_row_numbers(
        checkpoint(demand), [F.desc("demand"), "product_number"], "rank", start=0
    )
    category_ranked = add_row_numbers(ranked, ["cat_id", "rank"], "slot")
    categories = category_ranked.groupBy("cat_id").agg(
        F.sum("demand").alias("category_demand"), F.min("slot").alias("shelf")
    )
    return lookup(category_ranked, categories, "cat_id").selectExpr(
        "product_number",
        "rank",
        "shelf",
        "slot - shelf AS position",
        f"demand / {observation.get['all']} AS share",
        "demand / category_demand AS lead",
    )


def _expand_to_rankings(products: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category ranking and once for the global ranking."""
    stack_expr = (
        f"stack(2, shelf, position, {_GLOBAL_RANKING_ID}L, rank) AS (shelf, position)"
    )
    return products.selectExpr("* EXCEPT (shelf, position)", stack_expr)


def _build_customer_preferences(
    ranked_purchases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per customer and ranking they have purchased from.

    ``own`` counts their purchased products in the category and ``taken`` is a bitmap of those at the top of the
    ranking. ``reach`` is the search depth and ``floor`` is the minimum demand share; each leaves enough unpurchased
    products to fill all recommendations.
    """

    def build_bitmap_sql(position_col: str) -> str:
        return f"bit_or(IF({position_col} < {_BITMAP_SIZE}, shiftleft(1L, int({position_col})), 0L))"

    def build_search_depth_sql(count_col: str, bitmap_col: str) -> str:
        return f"IF(bit_count({bitmap_col}) + {NUM_RECOMMENDATIONS} <= {_BITMAP_SIZE}, bit_count({bitmap_col}), {count_col}) + {NUM_RECOMMENDATIONS}"

    top_shares = sorted(
        (row.share for row in catalog.filter(f"rank < {_BITMAP_SIZE}").collect()),
        reverse=True,
    )
    min_share = F.zeroifnull(
        F.try_element_at(F.lit([*top_shares, 0.0]), F.col("whole_reach").cast("int"))
    )
    customer_window = "OVER (PARTITION BY customer_id)"
    return (
        ranked_purchases.groupBy("customer_id", "shelf")
        .agg(
            F.expr("count(*) AS own"),
            F.expr(f"{build_bitmap_sql('position')} AS taken"),
            F.expr(f"{build_bitmap_sql('rank')} AS best"),
        )
        .selectExpr(
            "*",
            f"sum(own) {customer_window} AS all_own",
            f"bit_or(best) {customer_window} AS all_taken",
            f"shelf = min(shelf) {customer_window} AS is_first",
        )
        .selectExpr(
            "*", f"{build_search_depth_sql('all_own', 'all_taken')} AS whole_reach"
        )
        .withColumn("floor", min_share)
        .selectExpr(
            "customer_id",
            "floor",
            "is_first",
            f"""stack(2, shelf, own, taken, {build_search_depth_sql("own", "taken")},
                         {_GLOBAL_RANKING_ID}L, 0L, all_taken, whole_reach) AS (shelf, own, taken, reach)""",
        )
        .filter(f"is_first OR shelf != {_GLOBAL_RANKING_ID}")
        .drop("is_first")
    )


def _get_positions_beyond_bitmap(
    preferences: DataFrame, ranked_purchases: DataFrame
) -> DataFrame:
    """Return the first unpurchased positions beyond the bitmap, for preferences whose search depth exceeds it.

    Positions are exploded in two stages with a repartition in between to avoid skew, since a single customer may
    have bought every product.
    """
    overflow_preferences = preferences.filter(f"reach > {_BITMAP_SIZE}")
    positions = (
        overflow_preferences.selectExpr(
            "*",
            f"explode(sequence({_BITMAP_SIZE}L, reach - 1, {_POSITIONS_PER_ROW})) AS first",
        )
        .repartition("customer_id", "shelf", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_POSITIONS_PER_ROW}, reach) - 1)) AS position",
        )
    )
    overflow_purchases = lookup(
        ranked_purchases,
        overflow_preferences.select("customer_id").distinct(),
        "customer_id",
        "semi",
        spread_by=["rank"],
    )
    unpurchased = positions.join(
        _expand_to_rankings(overflow_purchases).hint("merge"),
        ["customer_id", "shelf", "position"],
        "anti",
    )
    return top_n_per_key(
        unpurchased, ["customer_id", "shelf"], ["position"], NUM_RECOMMENDATIONS
    ).select(*preferences.columns, "position")


def _generate_candidates(ranked_purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the top unpurchased products of each ranking a customer has purchased from, with their preferences."""
    preferences, observation = observe_metrics(
        _build_customer_preferences(ranked_purchases, catalog),
        deep=f"count_if(reach > {_BITMAP_SIZE})",
    )
    preferences = checkpoint(preferences)
    rankings = _expand_to_rankings(catalog)
    join_keys = ["shelf", "position"]
    bitmap_positions = preferences.selectExpr(
        "*", f"explode(sequence(0L, least(reach, {_BITMAP_SIZE}) - 1)) AS position"
    )
    bitmap_positions = bitmap_positions.filter("getbit(taken, int(position)) = 0")
    candidates = lookup(
        bitmap_positions,
        rankings.filter(f"position < {_BITMAP_SIZE}"),
        join_keys,
        "inner",
        spread_by=["customer_id"],
    )
    if not observation.get["deep"]:
        return candidates
    overflow_positions = checkpoint(
        _get_positions_beyond_bitmap(preferences, ranked_purchases)
    )
    return candidates.unionByName(
        lookup(
            overflow_positions,
            sized(rankings),
            join_keys,
            "inner",
            spread_by=["customer_id"],
        )
    )


def recommend_products(
    lines: DataFrame, versions: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ``NUM_RECOMMENDATIONS`` unpurchased products per buyer, based on purchases before ``cutoff``.

    A buyer gets fewer only if there are not enough unpurchased products left.
    """
    purchases = checkpoint(_get_weighted_purchases(lines, cutoff))
    catalog = checkpoint(_build_ranked_catalog(purchases, versions))
    ranking_dim = Dimension(sized(catalog.drop("share", "lead")), "product_number")
    ranked_purchases = (
        star_join(purchases, [ranking_dim])
        .filter("rank IS NOT NULL")
        .select("customer_id", "rank", "shelf", "position")
    )

    # Global-ranking candidates are scored without category preference. Where that affects the result,
    # the product is also a candidate from its category ranking.
    window_prefix = "PARTITION BY customer_id ORDER BY"
    return (
        _generate_candidates(ranked_purchases, catalog)
        .selectExpr(
            "*",
            f"own * lead + {SAFE_PICK_PRIOR_WEIGHT} * share AS safe",
            f"own * lead + {DISCOVERY_PRIOR_WEIGHT} * share AS daring",
        )
        .filter(
            f"safe >= {SAFE_PICK_PRIOR_WEIGHT} * floor OR daring >= {DISCOVERY_PRIOR_WEIGHT} * floor"
        )
        .repartition("customer_id")
        .groupBy("customer_id", "product_number", "rank")
        .agg(F.max("safe").alias("safe"), F.max("daring").alias("daring"))
        .selectExpr(
            "*",
            f"least(row_number() OVER ({window_prefix} safe DESC, rank), {NUM_RECOMMENDATIONS}) AS safe_place",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({window_prefix} safe_place, daring DESC, rank) AS place",
        )
        .select("customer_id", "place", "product_number")
        .filter(f"place <= {NUM_RECOMMENDATIONS}")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per buyer, based on the purchase history of all customers."""
    extract = read_extract(spark, data_dir)
    return recommend_products(
        sales_lines(extract.sales), product_versions(extract.products)
    )
