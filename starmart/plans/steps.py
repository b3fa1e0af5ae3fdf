"""Individual load steps, each runnable on its own against the source extracts.

Use these to inspect intermediate output when debugging an incorrect or missing warehouse row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit, zeroifnull

from starmart.functions.dates import (
    MIDNIGHT_KEY,
    date_key,
    day_of,
    default_time_key,
    time_key,
)
from starmart.functions.life_cycle import reached
from starmart.functions.measures import equal_weight, line_total
from starmart.functions.text import pad_code
from starmart.model.milestones import (
    CANCELLED,
    DELIVERED,
    IN_PROGRESS,
    PENDING,
    RECEIVED,
    RETURNED,
    Milestone,
)
from starmart.model.period import DEFAULT_CALENDAR, Period
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_DATE,
    DIM_TIME,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators import joins
from starmart.operators.conform import apply_defaults, conform_types, project
from starmart.operators.constraints import count_by
from starmart.operators.groups import latest_per_key, with_group_size
from starmart.operators.merge import compare_versions, get_type1_changes
from starmart.plans import calendars, facts
from starmart.plans.dimensions import (
    ADDRESSES,
    AUTHORS,
    BOOKS,
    LANGUAGE,
    MISSING_LOOKUP,
)
from starmart.plans.refreshes import CUTOFF
from starmart.plans.table_loads import (
    LIFE_CYCLE_PARENTS,
    load_parent_dimensions,
    open_loader,
)
from starmart.plans.view import SourceView
from starmart.sources.tables import Sources


def read_source(
    spark: SparkSession, source_dir: str, table: str = "cust_order"
) -> DataFrame:
    """Read a source table and validate it against its declared schema."""
    return Sources.from_files(spark, source_dir)[table]


def renamed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with warehouse column names, before row validation."""
    column_mapping = {
        "customer_bk": "customer_id",
        **joins.identity_mapping(["first_name", "last_name", "email"]),
    }
    return project(read_source(spark, source_dir, "store_customer"), column_mapping)


def lines_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with the fact table's default quantity, since the source has none."""
    lines = read_source(spark, source_dir, "order_line")
    return apply_defaults(lines, FACT_ORDER_LINE).select(*lines.columns, "qty")


def stamped_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return author credits with the insert timestamp assigned to new bridge rows."""
    credits = read_source(spark, source_dir, "book_author")
    return apply_defaults(credits, DIM_BOOK_AUTHOR).select(
        *credits.columns, "dwh_insert_date"
    )


def denormalized_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join books to their language and publisher, dropping only rows with a failed lookup."""
    validation = BOOKS.screen(Sources.from_files(spark, source_dir))
    return validation.rows.filter(~validation.faults[MISSING_LOOKUP]).select(
        *BOOKS.columns
    )


def conformed_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the denormalized books to the dimension's column order and types."""
    return conform_types(denormalized_books(spark, source_dir), DIM_BOOK)


def padded_language_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each book's language code, both raw and padded to the dimension's fixed width."""
    padded_code = pad_code(
        LANGUAGE.code_column, DIM_BOOK.length_limits[LANGUAGE.code_column]
    )
    books = denormalized_books(spark, source_dir)
    return books.select(
        "book_id_bk", LANGUAGE.code_column, padded_code.alias("padded_code")
    )


def credits_with_author_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate author credits and add each book's author count."""
    book_authors = (
        read_source(spark, source_dir, "book_author").drop("recorded_at").distinct()
    )
    return with_group_size(
        book_authors, ["book_id"], "authors", spread_by=["author_id"]
    )


def credit_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each credit's weighting factor, assuming none of its book's credits are rejected."""
    credits = credits_with_author_count(spark, source_dir)
    return credits.withColumn("weighting_factor", equal_weight("authors"))


def latest_address_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest address record for each customer, whether or not it is valid."""
    records = read_source(spark, source_dir, "customer_address")
    return latest_per_key(
        records, ["customer_id"], ["recorded_at", "address_id", "status_id"]
    )


def order_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar date of each order."""
    return read_source(spark, source_dir).select(
        "order_id", day_of("order_date").alias("day")
    )


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's date key, even if the date is outside the calendar range."""
    orders = read_source(spark, source_dir)
    return orders.select("order_id", date_key("order_date").alias("date_key"))


def order_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's time key, rounded to the nearest second of the day."""
    orders = read_source(spark, source_dir)
    return orders.select("order_id", time_key("order_date").alias("time_key"))


def date_only_keys(
    spark: SparkSession,
    source_dir: str,
    default: int = MIDNIGHT_KEY,
    calendar: Period = DEFAULT_CALENDAR,
) -> DataFrame:
    """Derive keys for publication dates, which have no time and use the ``default`` time key."""
    publication_date = col("publication_date")
    return read_source(spark, source_dir, "book").select(
        "book_id",
        date_key(publication_date).alias("date_key"),
        default_time_key(publication_date, default).alias("time_key"),
        (
            publication_date.isNotNull()
            & publication_date.between(calendar.first, calendar.last)
        ).alias("in_calendar"),
    )


def calendar_for_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, extended to cover every order, with an ``orders`` count per day."""
    order_dates = order_days(spark, source_dir).toDF("order_id", "order_date")
    start, end = order_dates.agg(
        least(F.min("order_date"), lit(DEFAULT_CALENDAR.first)),
        greatest(F.max("order_date"), lit(DEFAULT_CALENDAR.last)),
    ).first()
    return _with_order_counts(
        calendars.build_date_dimension(spark, Period(start, end)),
        order_dates,
        "order_date",
    )


def clock_for_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the time dimension with an ``orders`` count per second of the day."""
    time_keys = order_time_keys(spark, source_dir).toDF("order_id", "time_sk")
    return _with_order_counts(
        calendars.build_time_dimension(spark), time_keys, "time_sk"
    )


def orders_on_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that match the date dimension, with their date key."""
    view = _open_source_view(spark, source_dir)
    date_dim = view.read(DIM_DATE)
    orders = joins.look_up_date(
        view.sources["cust_order"], "order_date", date_dim, "fk_date"
    )
    return orders.select("order_id", "order_date", "fk_date").dropna()


def orders_on_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that have a timestamp, with their key from the time dimension."""
    view = _open_source_view(spark, source_dir)
    time_dim = view.read(DIM_TIME)
    orders = joins.look_up_time(
        view.sources["cust_order"], "order_date", time_dim, "fk_time"
    )
    return orders.select("order_id", "order_date", "fk_time").dropna()


def orders_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up customer and shipping method surrogate keys, dropping unmatched orders."""
    loader = open_loader(spark, source_dir)
    loader.load_masters(*LIFE_CYCLE_PARENTS)
    return facts.with_order_keys(
        loader.sources["cust_order"], loader.warehouse
    ).dropna()


def orders_with_known_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose destination exists in the address dimension."""
    view = _open_source_view(spark, source_dir)
    join_keys = {"dest_address_id": "address_bk"}
    return joins.semi_join(
        view.sources["cust_order"], view.read(DIM_ADDRESS), join_keys
    )


def lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate order lines and inner join them to their order headers."""
    sources = Sources.from_files(spark, source_dir)
    return facts.deduplicate_lines(sources["order_line"]).join(
        sources["cust_order"], "order_id"
    )


def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute price plus shipping for lines with an order and shipping method; null on overflow."""
    lines_with_cost = joins.look_up(
        lines_with_headers(spark, source_dir),
        read_source(spark, source_dir, "shipping_method"),
        on={"shipping_method_id": "method_id"},
        take={"cost": "cost"},
    )
    total_price = line_total("price", lit(1), "cost").alias("total_price")
    return lines_with_cost.select("line_id", "price", "cost", total_price)


def events_of_status(
    spark: SparkSession, source_dir: str, milestone: Milestone = DELIVERED
) -> DataFrame:
    """Return the order history events for one milestone."""
    history = read_source(spark, source_dir, "order_history")
    return history.filter(col("status_id") == milestone.status_id)


def orders_with_events(
    spark: SparkSession, source_dir: str, milestone: Milestone = RECEIVED
) -> DataFrame:
    """Join orders to their history events for one milestone, keeping duplicate events."""
    events = events_of_status(spark, source_dir, milestone)
    joined = read_source(spark, source_dir).join(events, "order_id")
    return joined.select("order_id", "order_date", "history_id", "status_date")


def orders_short_of(
    spark: SparkSession, source_dir: str, milestone: Milestone = DELIVERED
) -> DataFrame:
    """Return received orders that have not yet reached ``milestone``."""
    orders = _open_source_view(spark, source_dir).read(FACT_ORDER_LIFE_CYCLE)
    return orders.filter(~reached(milestone)).select("order_bk", *RECEIVED.keys)


def orders_not_loaded(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return orders missing from a snapshot loaded as of ``cutoff``."""
    sources = Sources.from_files(spark, source_dir)
    cutoff_snapshot = SourceView(sources.as_of(cutoff)).read(FACT_ORDER_LIFE_CYCLE)
    return joins.anti_join(
        sources["cust_order"], cutoff_snapshot, {"order_id": "order_bk"}
    )


def pending_milestone_updates(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the rows a refresh would update in the ``cutoff`` snapshot, with their new values."""
    view = _open_source_view(spark, source_dir)
    cutoff_snapshot = SourceView(view.sources.as_of(cutoff)).read(FACT_ORDER_LIFE_CYCLE)
    changes = facts.life_cycle_changes(
        cutoff_snapshot, view.read(FACT_ORDER_LIFE_CYCLE)
    )
    return changes.filter("order_pk IS NOT NULL").drop(
        "order_pk", "fk_customer", "fk_shipping_method"
    )


def pending_address_overwrites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 1 address upserts from the change log, excluding no-op updates."""
    view = _open_source_view(spark, source_dir)
    updated_addresses = ADDRESSES.rows(view.sources, with_changes=True)
    changes = get_type1_changes(view.read(DIM_ADDRESS), updated_addresses, DIM_ADDRESS)
    return changes.withColumn("is_new", isnull("address_pk")).drop("address_pk")


def appended_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append authors found only in the change log and return the stored dimension."""
    loader = open_loader(spark, source_dir)
    loader.load_masters(AUTHORS)
    warehouse = loader.warehouse
    existing = loader.warehouse.read(DIM_AUTHOR)
    changes = get_type1_changes(
        existing, AUTHORS.rows(loader.sources, with_changes=True), DIM_AUTHOR
    )
    warehouse.save(DIM_AUTHOR, changes.filter("author_pk IS NULL"))
    comparison = compare_versions(existing, warehouse.read(DIM_AUTHOR), DIM_AUTHOR)
    return comparison.select(*DIM_AUTHOR.columns, "outcome")


def clustered_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored book dimension after clustering its files by business key."""
    loader = open_loader(spark, source_dir)
    loader.load_masters(BOOKS)
    loader.warehouse.recluster(DIM_BOOK)
    return loader.warehouse.read(DIM_BOOK)


def received_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored snapshot after inserting a row for each received order."""
    return _after_passes(spark, source_dir, [RECEIVED])


def pending_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot of received orders after merging only pending events."""
    return _after_passes(spark, source_dir, [RECEIVED, PENDING])


def in_progress_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot of received orders after merging only delivery-in-progress events."""
    return _after_passes(spark, source_dir, [RECEIVED, IN_PROGRESS])


def delivered_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot of received orders after merging only delivered events."""
    return _after_passes(spark, source_dir, [RECEIVED, DELIVERED])


def cancelled_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot of received orders after merging only cancellation events."""
    return _after_passes(spark, source_dir, [RECEIVED, CANCELLED])


def returned_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot of received orders after merging only return events."""
    return _after_passes(spark, source_dir, [RECEIVED, RETURNED])


def _after_passes(
    spark: SparkSession, source_dir: str, passes: Sequence[Milestone]
) -> DataFrame:
    loader = open_loader(spark, source_dir)
    load_parent_dimensions(loader, LIFE_CYCLE_PARENTS)
    for milestone in passes:
        loader.load_life_cycle([milestone])
    milestone_keys = [column for milestone in passes for column in milestone.keys]
    return loader.warehouse.read(FACT_ORDER_LIFE_CYCLE).select(
        "order_pk", "order_bk", *milestone_keys
    )


def _open_source_view(spark: SparkSession, source_dir: str) -> SourceView:
    return SourceView(Sources.from_files(spark, source_dir))


def _with_order_counts(dimension: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    joined = dimension.join(count_by(orders, [key]), key, "left")
    return joined.select(*dimension.columns, zeroifnull("row_count").alias("orders"))
