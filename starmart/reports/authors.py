"""Author sales reports built on the book-author bridge table.

Sales of a co-written book are attributed in one of three ways: in full to each author, split by
weight, or once to the circle (connected component) of co-authors. Authorless books are excluded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, pmod, zeroifnull

from starmart.functions.columns import ColumnOrName
from starmart.functions.measures import WEIGHTED_TOTAL_TYPE, money_sum, ratio
from starmart.model.period import Period
from starmart.model.tables import DIM_AUTHOR, DIM_BOOK_AUTHOR, FACT_ORDER_LINE
from starmart.operators.components import linked_groups
from starmart.operators.constraints import count_by
from starmart.operators.groups import min_member_with_same_set, with_group_size
from starmart.operators.tasks import estimate_task_count
from starmart.plans.view import Location, open_star
from starmart.reports.measures import (
    MEASURE_INPUT_COLUMNS,
    roll_up_sales,
    grain_keys,
    item_revenue,
    aggregate_sales,
    total_revenue,
    units,
)
from starmart.session import run_concurrently
from starmart.storage.scratch import COMPACT_PARQUET_OPTIONS, materialize
from starmart.storage.star import StarSchema

AUTHOR_KEY = "author_key_fk"

# Up to this average number of authors per line, a direct join shuffles less than grouping authors.
MOST_PAIRS_PER_LINE = 4


def sales_by_author(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    grain: str = "year",
) -> DataFrame:
    """Aggregate sales by author and time ``grain``. Each co-author gets full credit."""
    star = open_star(spark, location, period)
    lines = star.read(FACT_ORDER_LINE, period).select(
        "fk_book", "fk_date", *MEASURE_INPUT_COLUMNS
    )
    return aggregate_author_sales(
        star, materialize(lines, COMPACT_PARQUET_OPTIONS), *grain_keys(grain)
    )


def aggregate_author_sales(
    star: StarSchema, lines: DataFrame, *when: ColumnOrName
) -> DataFrame:
    """Aggregate the sales measures of ``lines`` by author and the time columns in ``when``.

    Lines are joined directly to their authors only if a count shows that the join fan-out is
    low. ``lines`` is read several times, so it should be materialized.
    """
    bridge = materialize(
        star.read(DIM_BOOK_AUTHOR).selectExpr("book_key_fk fk_book", AUTHOR_KEY)
    )
    line_counts = count_by(lines, ["fk_book"]).join(bridge, "fk_book")
    (pair_count,) = line_counts.agg(zeroifnull(F.sum("row_count"))).first()
    if pair_count > MOST_PAIRS_PER_LINE * lines.count():
        return _aggregate_sales_via_author_groups(star, lines, bridge, *when)

    num_partitions = estimate_task_count(star.spark, pair_count)
    period_cols = lines.select(*when).columns
    authors = star.follow(bridge, AUTHOR_KEY, DIM_AUTHOR, author_id="author_bk")
    author_lines = lines.join(authors, "fk_book").select(
        "author_id", *when, *MEASURE_INPUT_COLUMNS
    )
    # Salt to spread bestselling authors across tasks. One salt per order keeps subtotals additive.
    salted = author_lines.withColumn(
        "part", pmod(F.hash("order_id_bk"), lit(num_partitions))
    )
    subtotals = aggregate_sales(
        salted.repartition(num_partitions, "author_id", "part"),
        "author_id",
        "part",
        *period_cols,
    )
    sales = roll_up_sales(
        subtotals.drop("part").repartition(num_partitions, "author_id"),
        "author_id",
        *period_cols,
    )
    names = star.read(DIM_AUTHOR).groupBy(col("author_bk").alias("author_id"))
    # Left join to an aggregate so the optimizer can eliminate the join when the names are unused.
    enriched = sales.join(
        names.agg(F.max("author_name").alias("author_name")), "author_id", "left"
    )
    return enriched.select("author_id", "author_name", *sales.columns[1:])


def _aggregate_sales_via_author_groups(
    star: StarSchema, lines: DataFrame, bridge: DataFrame, *when: ColumnOrName
) -> DataFrame:
    """Compute ``aggregate_author_sales`` without the join fan-out of many-author bestsellers.

    Authors with the same set of books form a team, which is aggregated once and expanded to its
    authors at the end. Units and revenue are summed over the team's books. The order count is that
    of its best-selling book (``lead``), plus the distinct orders of its other books that do not
    include the lead, so only those other books need order-level processing.
    """
    order_key = "order_id_bk"

    def aggregate_by_order_and_book() -> tuple[DataFrame, DataFrame]:
        measures = units(), lit(1).alias("orders"), item_revenue(), total_revenue()
        order_sales = materialize(
            lines.groupBy(order_key, "fk_book", *when).agg(*measures)
        )
        return order_sales, materialize(
            roll_up_sales(order_sales, *order_sales.columns[1 : 2 + len(when)])
        )

    def build_teams() -> tuple[DataFrame, DataFrame]:
        teams = materialize(
            min_member_with_same_set(bridge, AUTHOR_KEY, "fk_book", "team")
        )
        return teams, bridge.join(
            teams.filter(f"team = {AUTHOR_KEY}"), AUTHOR_KEY
        ).drop(AUTHOR_KEY)

    (order_sales, book_sales), (teams, team_books) = run_concurrently(
        star.spark, aggregate_by_order_and_book, build_teams
    )
    group_keys = ["team", *book_sales.columns[1 : 1 + len(when)]]
    order_counts = book_sales.groupBy("fk_book").agg(F.sum("orders").alias("orders"))
    lead_book = max_by("fk_book", "orders").alias("lead")
    lead_books = materialize(
        team_books.join(order_counts, "fk_book").groupBy("team").agg(lead_book)
    )
    team_books = team_books.join(lead_books, "team")
    lead_orders = expr("if(fk_book = lead, orders, 0)")
    team_book_sales = team_books.join(book_sales, "fk_book").withColumn(
        "orders", lead_orders
    )

    other_orders = order_sales.join(
        team_books.filter("fk_book != lead"), "fk_book"
    ).select(*group_keys, "lead", order_key)
    without_lead = other_orders.join(
        order_sales.selectExpr(order_key, "fk_book AS lead"),
        [order_key, "lead"],
        "anti",
    )
    extra_orders = without_lead.distinct().withColumn("orders", lit(1))

    sales = roll_up_sales(
        team_book_sales.unionByName(extra_orders, allowMissingColumns=True), *group_keys
    )
    enriched = _with_author(teams, star).join(sales, "team")
    return enriched.select("author_id", "author_name", *sales.columns[1:])


def author_revenue_attribution(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Allocate book revenue to authors, both by stored weight and by exact share.

    The stored weights are rounded, so only ``exact_revenue`` sums to the books' revenue.
    """
    star = open_star(spark, location, period)
    bridge = with_group_size(
        star.read(DIM_BOOK_AUTHOR), ["book_bk"], "authors", ["author_bk"]
    )
    shares = (
        bridge.join(revenue_per_book(star, period), "book_key_fk")
        .groupBy(AUTHOR_KEY)
        .agg(
            count("*").alias("books"),
            expr("sum(total_revenue * weighting_factor)")
            .cast(WEIGHTED_TOTAL_TYPE)
            .alias("weighted_revenue"),
            F.sum(ratio("total_revenue", "authors")).alias("exact_revenue"),
        )
    )
    return _with_author(shares, star).select(
        "author_id", "author_name", *shares.columns[1:]
    )


def coauthor_circles(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Return each author's circle: their connected component in the co-authorship graph.

    A book belongs to exactly one circle, so circle revenue is additive without weights. A
    circle is identified by its lowest author id.
    """
    star = open_star(spark, location, period)
    bridge = star.read(DIM_BOOK_AUTHOR).selectExpr(
        "author_bk AS author_id", "book_key_fk"
    )
    (authors, books), revenue = run_concurrently(
        spark,
        partial(linked_groups, bridge, "author_id", "book_key_fk", "circle"),
        partial(materialize, revenue_per_book(star, period)),
    )
    books_with_revenue = books.join(revenue, "book_key_fk", "left")
    circles = (
        authors.unionByName(books_with_revenue, allowMissingColumns=True)
        .groupBy("circle")
        .agg(
            F.min("author_id").alias("circle_id"),
            count("author_id").alias("circle_authors"),
            count("book_key_fk").alias("circle_books"),
            money_sum("total_revenue").alias("circle_revenue"),
        )
    )
    # Materialize because AQE splits a skewed join only if both sides come directly from a shuffle.
    return authors.join(materialize(circles), "circle").drop("circle")


def revenue_per_book(star: StarSchema, period: Period | None = None) -> DataFrame:
    """Return ``total_revenue`` for each book with sales, keyed by the bridge's ``book_key_fk``."""
    lines = star.read(FACT_ORDER_LINE, period)
    return lines.groupBy(col("fk_book").alias("book_key_fk")).agg(total_revenue())


def _with_author(df: DataFrame, star: StarSchema) -> DataFrame:
    return star.follow(df, AUTHOR_KEY, DIM_AUTHOR, "author_name", author_id="author_bk")
