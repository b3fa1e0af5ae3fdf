"""Transformations for the order line fact and the order life cycle accumulating snapshot."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from starmart.functions.columns import any_of
from starmart.functions.dates import (
    date_key,
    is_in_period,
    datetime_key,
    split_datetime_key,
    time_key,
)
from starmart.functions.life_cycle import reached
from starmart.functions.measures import line_total
from starmart.model.milestones import MILESTONES, RECEIVED, STATUS_IDS, Milestone
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_BOOK,
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.conform import apply_defaults
from starmart.operators.events import pivot_first
from starmart.operators.groups import deduplicate_details
from starmart.operators.joins import identity_mapping
from starmart.operators.merge import get_write_once_changes
from starmart.operators.ordering import Materializer
from starmart.operators.screening import ValidatedRows
from starmart.storage.scratch import materialize
from starmart.storage.star import StarSchema

# The fact's grain, mapped to the columns of ``order_line``.
LINE_GRAIN = {"order_id_bk": "order_id", "order_line_bk": "line_id"}

_ORDER_KEYS = ("fk_customer", "fk_shipping_method")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep one arbitrary row per order line, since rows with the same line id are duplicates."""
    return lines.dropDuplicates(list(LINE_GRAIN.values()))


def screen_lines(
    lines: DataFrame,
    orders: DataFrame,
    star: StarSchema,
    attributes: Collection[str] = (),
    tasks: int | None = None,
) -> ValidatedRows:
    """Deduplicate order lines, add all fact columns and validate the required ones.

    Customer, address, shipping method and date keys are resolved once per order, before the join
    to the lines. Every line gets its order's full shipping cost as of load time.
    ``attributes`` lists extra columns to include from the book or destination address.

    ``lines`` are deduplicated in the same shuffle that joins them to their orders. ``tasks`` sets
    that shuffle's partition count, which bounds the memory use of a downstream aggregation.
    """
    book_columns, address_columns = (
        identity_mapping(table.among(attributes)) for table in (DIM_BOOK, DIM_ADDRESS)
    )
    look_up_key = star.look_up_surrogate
    headers = look_up_key(
        orders,
        "shipping_method_id",
        DIM_SHIP_METHOD,
        "fk_ship_method",
        ship_method_cost="cost",
    )
    headers = look_up_key(headers, "customer_id", DIM_CUSTOMER, "fk_customer")
    headers = look_up_key(
        headers, "dest_address_id", DIM_ADDRESS, "fk_address", **address_columns
    )
    headers = headers.withColumns(
        {
            "fk_date": F.when(
                is_in_period("order_date", star.calendar), date_key("order_date")
            ),
            "fk_time": time_key("order_date"),
            "_header": col("order_id"),
        }
    )

    df = look_up_key(lines, "book_id", DIM_BOOK, "fk_book", **book_columns)
    df = deduplicate_details(df, "order_id", "line_id", tasks).join(
        headers, "order_id", "left"
    )
    df = df.withColumns({key: col(source) for key, source in LINE_GRAIN.items()})
    df = apply_defaults(df, FACT_ORDER_LINE)
    df = df.withColumn("total_price", line_total("price", "qty", "ship_method_cost"))
    required_columns = {
        "no_order": "_header",
        "no_book": "fk_book",
        "no_customer": "fk_customer",
        "no_ship_method": "fk_ship_method",
        "no_address": "fk_address",
        "no_date": "fk_date",
        "null_price": "price",
        "overflow": "total_price",
    }
    return ValidatedRows(
        df, {reason: isnull(column) for reason, column in required_columns.items()}
    )


def get_rejected_events(
    history: DataFrame,
    orders: DataFrame,
    star: StarSchema,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return distinct status events with an unknown order, status or date, with the reject reason.

    Only order ids are joined to ``orders``. Unmatched ids are materialized with ``keep``, so Spark
    knows their size and can broadcast a small set instead of shuffling the history.
    """
    unmatched_ids = keep(
        history.select("order_id").distinct().join(orders, "order_id", "left_anti")
    )
    reject_conditions = {
        "no_order": isnull("order_id") | isnotnull("_unknown"),
        "unknown_status": ~col("status_id").isin(STATUS_IDS).eqNullSafe(True),
        "no_date": ~is_in_period("status_date", star.calendar).eqNullSafe(True),
    }
    df = history.join(
        unmatched_ids.withColumn("_unknown", lit(True)), "order_id", "left"
    )
    return ValidatedRows(df, reject_conditions).rejected().distinct()


def filter_status_events(
    history: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return history rows that have an order id, a timestamp and a status in ``milestones``."""
    status_ids = [milestone.status_id for milestone in milestones]
    non_null_events = history.filter("order_id IS NOT NULL AND status_date IS NOT NULL")
    return non_null_events.filter(col("status_id").isin(status_ids))


def filter_events_in_calendar(
    history: DataFrame, star: StarSchema, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return status events within the calendar range. Others are skipped until it is extended."""
    return filter_status_events(history, milestones).filter(
        is_in_period("status_date", star.calendar)
    )


def pivot_milestone_keys(
    events: DataFrame, when: str = "status_date", prefix: str = ""
) -> DataFrame:
    """Pivot events to one row per order, with the earliest ``datetime_key`` of each milestone.

    Columns are named ``prefix`` plus the milestone's stem. Deriving the keys before the pivot
    generates the date arithmetic once instead of six times, which keeps the generated code small
    enough for the JVM to compile.
    """
    columns = {prefix + milestone.stem: milestone.status_id for milestone in MILESTONES}
    return pivot_first(events, "order_id", "status_id", datetime_key(when), columns)


def with_order_keys(
    orders: DataFrame, star: StarSchema, *extra_columns: str
) -> DataFrame:
    """Return order ids with their customer and shipping method surrogate keys, null if unmatched.

    ``extra_columns`` lists additional columns of ``orders`` to keep.
    """
    look_up_key = star.look_up_surrogate
    keyed_orders = look_up_key(
        orders, "shipping_method_id", DIM_SHIP_METHOD, "fk_shipping_method"
    )
    keyed_orders = look_up_key(keyed_orders, "customer_id", DIM_CUSTOMER, "fk_customer")
    return keyed_orders.select("order_id", *_ORDER_KEYS, *extra_columns)


def get_orders_to_upsert(
    events: DataFrame, stored: DataFrame, orders: DataFrame, star: StarSchema
) -> DataFrame:
    """Return the orders for which ``events`` insert a snapshot row or set a new milestone.

    The result has the order, customer and shipping method ids. Incoming and ``stored`` milestones
    are compared as bitmasks to avoid shuffling dates and times.
    """
    id_columns = ("customer_id", "shipping_method_id")
    stored_bitmask = sum(
        F.when(reached(m), 1 << m.status_id).otherwise(0) for m in MILESTONES
    )
    incoming = events.groupBy("order_id").agg(
        expr("bit_or(shiftleft(1, status_id)) AS _logged")
    )
    existing = stored.select(
        col("order_bk").alias("order_id"), stored_bitmask.alias("_set")
    )
    changed_orders = incoming.join(existing, "order_id", "left").filter(
        "(_logged & ~zeroifnull(_set)) != 0"
    )
    changed_orders = changed_orders.join(orders, "order_id", "left")
    keyed_orders = with_order_keys(changed_orders, star, *id_columns, "_logged", "_set")
    is_received = col("_logged").bitwiseAND(1 << RECEIVED.status_id) != 0
    can_insert = is_received & ~any_of(isnull(key) for key in _ORDER_KEYS)
    return keyed_orders.filter(isnotnull("_set") | can_insert).select(
        "order_id", *id_columns
    )


def build_life_cycle_batch(
    milestone_keys: DataFrame, orders: DataFrame, star: StarSchema
) -> DataFrame:
    """Map the output of ``pivot_milestone_keys`` to the snapshot's columns."""
    key_columns = {"order_bk": col("order_id")}
    for milestone in MILESTONES:
        key_columns.update(zip(milestone.keys, split_datetime_key(milestone.stem)))
    return milestone_keys.join(
        with_order_keys(orders, star), "order_id", "left"
    ).withColumns(key_columns)


def filter_valid_received_orders(df: DataFrame) -> DataFrame:
    """Return snapshot rows with non-null received date, customer and shipping method keys."""
    required_columns = (*_ORDER_KEYS, RECEIVED.date_key)
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
    )


def life_cycle_changes(
    stored: DataFrame, batch: DataFrame, revisable: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return inserts for newly received orders and updates for stored rows with a new milestone.

    Milestones are write-once, even if the batch contains an earlier event, unless ``revisable``
    allows an update for the milestone's date key.
    """
    column_groups = [_ORDER_KEYS, *(milestone.keys for milestone in MILESTONES)]
    return filter_valid_received_orders(
        get_write_once_changes(
            stored, batch, FACT_ORDER_LIFE_CYCLE, column_groups, revisable
        )
    )
