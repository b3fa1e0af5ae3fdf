"""Recommend books that are frequently bought together with a customer's past purchases."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, lit, spark_partition_id, struct

from starmart.model.period import Period
from starmart.model.tables import DIM_BOOK, DIM_CUSTOMER, FACT_ORDER_LINE
from starmart.operators.baskets import top_companions
from starmart.operators.constraints import count_by
from starmart.operators.ordering import add_row_numbers, top_n_per_group
from starmart.plans.view import Location, open_star
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize

DEFAULT_SPLIT = date(2025, 7, 1)

# Pseudo-count added to each book's order count to down-weight rarely sold books.
SHRINKAGE = 10

# Penalty for a book the customer already owns, large enough to outweigh all positive weights.
_EXCLUSION_SCORE = -(2**62)

_RANKS_PER_ROW = 1_000

# Approximate number of weights a task aggregates at once. This does not affect the result.
VOTES_PER_BLOCK = 4_000_000


def recommend_books(
    spark: SparkSession,
    location: Location,
    split: date = DEFAULT_SPLIT,
    places: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Recommend the top unpurchased books for each customer with purchases before ``split``.

    Uses item-based collaborative filtering. The model holds each book's ``neighbours`` most
    frequently co-purchased books, weighted by the share of its orders that contain them. ``score``
    sums these weights over the customer's books. All other books score 0 and backfill the list by
    popularity, so it has fewer than ``places`` entries only if the catalogue is exhausted.
    """
    star = open_star(spark, location)
    lines = star.read(FACT_ORDER_LINE, Period(date.min, split - timedelta(days=1)))
    lines = star.follow(lines, "fk_book", DIM_BOOK, item="book_id_bk")
    sold = materialize(lines.selectExpr("fk_customer", "order_id_bk AS basket", "item"))
    (ownership, popularity), co_purchases = run_concurrently(
        spark,
        partial(_build_ownership_tables, sold, neighbours),
        partial(top_companions, sold, neighbours),
    )
    weights = (
        co_purchases.join(
            popularity.selectExpr("item AS companion", "rank"), "companion"
        )
        # Store weights as integer millionths so the total does not depend on summation order.
        .selectExpr(
            "item", "rank", f"shared * 1000000 DIV (baskets + {SHRINKAGE}) AS vote"
        )
    )
    model = materialize(
        weights.union(popularity.select("item", "rank", lit(_EXCLUSION_SCORE)))
        .repartition("item")
        .groupBy("item")
        .agg(collect_list(struct("rank", "vote")).alias("ballot"))
        .selectExpr("item AS book", "ballot.rank AS ranks", "ballot.vote AS votes")
    )
    scores = (
        _candidate_scores(ownership, model, places)
        .groupBy("fk_customer", "rank")
        .agg((F.sum("vote") / 1e6).alias("score"))
        .filter("score >= 0")
    )
    top_books = top_n_per_group(
        scores, ["fk_customer"], [desc("score"), "rank"], places, "place"
    )
    recommendations = star.follow(
        top_books, "fk_customer", DIM_CUSTOMER, customer_id="customer_bk"
    )
    return recommendations.join(popularity, "rank").selectExpr(
        "customer_id", "place", "item AS book_id", "score"
    )


def _build_ownership_tables(
    sold: DataFrame, neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct customer-book pairs and each book's ``rank`` by number of owners.

    The pairs are range-partitioned into even blocks, so only the first and last customer of a
    ``block`` can also have rows in another block.
    """
    spark = sold.sparkSession
    key_cols = ["fk_customer", "item"]
    min_blocks = math.ceil(sold.count() * (neighbours + 1) / VOTES_PER_BLOCK)
    num_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
    partitioned = (
        sold.select(*key_cols).repartitionByRange(num_blocks, *key_cols).distinct()
    )
    ownership = materialize(partitioned.withColumn("block", spark_partition_id()))
    return ownership, add_row_numbers(
        count_by(ownership, ["item"]), "rank", [desc("row_count"), "item"]
    )


def _candidate_scores(ownership: DataFrame, model: DataFrame, places: int) -> DataFrame:
    """Return partial scores to sum for each ``rank`` that could be in a customer's top ``places``.

    A book's neighbour list is shuffled once to each block that contains one of its owners, and the
    weights are pre-aggregated there. This avoids shuffling the many individual weights that each
    purchase generates.
    """
    neighbour_lists = (
        ownership.selectExpr("block AS asked_by", "item AS book")
        .distinct()
        .join(model, "book")
    )
    cogrouped = ownership.groupBy("block").cogroup(neighbour_lists.groupBy("asked_by"))
    partial_scores = cogrouped.applyInArrow(
        _make_block_scorer(places), "fk_customer bigint, rank bigint, vote bigint"
    )
    boundary_customers = materialize(
        ownership.groupBy("block").agg(F.max("fk_customer").alias("fk_customer"))
    )
    boundary_rows = ownership.join(boundary_customers, "fk_customer", "left_semi")
    return partial_scores.union(
        _popular_candidates(boundary_rows, places).withColumn("vote", lit(0))
    )


def _make_block_scorer(places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    # Closures are serialized with the task, so executors do not need this package installed.
    def get_group_offsets(sizes: np.ndarray) -> np.ndarray:
        return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)

    def score_block(ownership: pa.Table, neighbour_lists: pa.Table) -> pa.Table:
        ranks, weights = (
            pc.list_flatten(neighbour_lists[name]).to_numpy()
            for name in ("ranks", "votes")
        )
        sizes = pc.list_value_length(neighbour_lists["ranks"]).to_numpy()
        list_idx = pc.index_in(
            ownership["item"], neighbour_lists["book"].combine_chunks()
        ).to_numpy()
        start = (sizes.cumsum() - sizes)[list_idx]
        length = sizes[list_idx]
        flat_idx = np.repeat(start, length) + get_group_offsets(length)

        customers, owner_idx = np.unique(
            ownership["fk_customer"].to_numpy(), return_inverse=True
        )
        num_popular = np.bincount(owner_idx) + places
        stride = max(ranks.max(), num_popular.max()) + 1
        neighbour_keys = np.repeat(owner_idx * stride, length) + ranks[flat_idx]
        popular_keys = (
            np.repeat(np.arange(len(customers)) * stride, num_popular)
            + get_group_offsets(num_popular)
            + 1
        )
        keys, key_idx = np.unique(
            np.concatenate([neighbour_keys, popular_keys]), return_inverse=True
        )
        scores = np.zeros(len(keys), np.int64)
        np.add.at(scores, key_idx[: len(neighbour_keys)], weights[flat_idx])

        customer_idx, rank = np.divmod(keys, stride)
        # Each customer's keys are in rank order and the sort is stable, so rank breaks ties.
        top_idx = np.lexsort((-scores, customer_idx))[
            get_group_offsets(np.bincount(customer_idx)) < places
        ]
        # The first and last customer may have only partial scores, so keep all their candidates.
        mask = (customer_idx == 0) | (customer_idx == len(customers) - 1)
        mask[top_idx] = True
        columns = {
            "fk_customer": customers[customer_idx[mask]],
            "rank": rank[mask],
            "vote": scores[mask],
        }
        return pa.table(columns)

    return score_block


def _popular_candidates(ownership: DataFrame, places: int) -> DataFrame:
    """Generate enough top popularity ranks per customer to include ``places`` unpurchased books.

    The ranks are generated in chunks to avoid skew: a customer who owns most of the catalogue is
    spread over many tasks.
    """
    rank_chunks = count_by(ownership, ["fk_customer"]).selectExpr(
        "fk_customer",
        f"row_count + {places} AS last",
        f"explode(sequence(1, row_count + {places}, {_RANKS_PER_ROW})) AS first",
    )
    return rank_chunks.repartition("fk_customer", "first").selectExpr(
        "fk_customer",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS rank",
    )
