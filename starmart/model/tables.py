"""The eleven tables of the bookstore warehouse: two fact tables and their shared dimensions."""

from __future__ import annotations

from starmart.model.milestones import MILESTONES, RECEIVED
from starmart.model.spec import Field, TableSpec, foreign_key_to, text

MONEY_TYPE = "decimal(10,2)"

DIM_DATE = TableSpec(
    "dim_date",
    fields=(
        Field("date_sk", "int"),
        Field("order_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("day", "int"),
        Field("iso_weekday", "int"),
    ),
    grain=("order_date",),
)

DIM_TIME = TableSpec(
    "dim_time",
    fields=(
        Field("time_sk", "int"),
        text("order_time", 8),
        Field("hour", "int"),
        Field("minute", "int"),
        Field("second", "int"),
    ),
    grain=("hour", "minute", "second"),
)

DIM_SHIP_METHOD = TableSpec(
    "dim_ship_method",
    fields=(
        Field("method_key_pk"),
        Field("method_id_bk"),
        text("method_name", 100),
        Field("cost", MONEY_TYPE),
    ),
    grain=("method_id_bk",),
)

DIM_ADDRESS = TableSpec(
    "dim_address",
    fields=(
        Field("address_pk"),
        Field("address_bk"),
        text("street_number", 20),
        text("street_name", 150),
        text("city", 100),
        Field("country_id"),
        text("country_name", 100),
    ),
    grain=("address_bk",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    fields=(
        Field("customer_pk"),
        Field("customer_bk"),
        text("first_name", 100),
        text("last_name", 100),
        text("email", 200),
        Field("address_id", required=False),
        Field("status_id", required=False),
        Field("ssc", "int", required=False),
    ),
    grain=("customer_bk",),
)

# The only table whose foreign keys reference business keys; all others use surrogate keys.
DIM_CUST_ADD = TableSpec(
    "dim_cust_add",
    fields=(
        Field("cust_add_pk"),
        Field("customer_id"),
        Field("address_id"),
        Field("status_id_bk"),
        text("address_status", 50),
    ),
    grain=("customer_id", "address_id"),
    foreign_keys=(
        foreign_key_to("customer_id", DIM_CUSTOMER, "customer_bk"),
        foreign_key_to("address_id", DIM_ADDRESS, "address_bk"),
    ),
)

DIM_AUTHOR = TableSpec(
    "dim_author",
    fields=(Field("author_pk"), Field("author_bk"), text("author_name", 200)),
    grain=("author_bk",),
)

DIM_BOOK = TableSpec(
    "dim_book",
    fields=(
        Field("book_key_pk"),
        Field("book_id_bk"),
        text("title", 500),
        text("isbn13", 20, required=False),
        Field("language_id"),
        text("language_code", 8, padded=True),
        text("language_name", 100),
        Field("num_pages", "smallint", required=False),
        Field("publication_date", "date", required=False),
        Field("publisher_id"),
        text("publisher_name", 200),
    ),
    grain=("book_id_bk",),
)

DIM_BOOK_AUTHOR = TableSpec(
    "dim_book_author",
    fields=(
        Field("book_author_pk"),
        Field("book_key_fk"),
        Field("author_key_fk"),
        Field("book_bk"),
        Field("author_bk"),
        Field("weighting_factor", "decimal(3,2)", default="1.00"),
        Field("dwh_insert_date", "timestamp_ntz", default="localtimestamp()"),
    ),
    grain=("book_bk", "author_bk"),
    foreign_keys=(
        foreign_key_to("book_key_fk", DIM_BOOK),
        foreign_key_to("author_key_fk", DIM_AUTHOR),
    ),
)

FACT_ORDER_LINE = TableSpec(
    "fact_order_line",
    fields=(
        Field("sales_order_pk"),
        Field("order_line_bk"),
        Field("order_id_bk"),
        Field("fk_book"),
        Field("fk_customer"),
        Field("fk_address"),
        Field("fk_ship_method"),
        Field("fk_date", "int"),
        Field("fk_time", "int"),
        Field("ship_method_cost", MONEY_TYPE),
        Field("price", MONEY_TYPE),
        Field("qty", "smallint", default="1"),
        Field("total_price", MONEY_TYPE),
    ),
    grain=("order_id_bk", "order_line_bk"),
    foreign_keys=(
        foreign_key_to("fk_book", DIM_BOOK),
        foreign_key_to("fk_customer", DIM_CUSTOMER),
        foreign_key_to("fk_address", DIM_ADDRESS),
        foreign_key_to("fk_ship_method", DIM_SHIP_METHOD),
        foreign_key_to("fk_date", DIM_DATE),
        foreign_key_to("fk_time", DIM_TIME),
    ),
    dated_by="fk_date",
)

FACT_ORDER_LIFE_CYCLE = TableSpec(
    "fact_order_life_cycle",
    fields=(
        Field("order_pk"),
        Field("order_bk"),
        Field("fk_customer"),
        Field("fk_shipping_method"),
        *(
            Field(column, "int", required=milestone is RECEIVED)
            for milestone in MILESTONES
            for column in milestone.keys
        ),
    ),
    grain=("order_bk",),
    foreign_keys=(
        foreign_key_to("fk_customer", DIM_CUSTOMER),
        foreign_key_to("fk_shipping_method", DIM_SHIP_METHOD),
        *(foreign_key_to(milestone.date_key, DIM_DATE) for milestone in MILESTONES),
        *(foreign_key_to(milestone.time_key, DIM_TIME) for milestone in MILESTONES),
    ),
    dated_by=RECEIVED.date_key,
    accumulating=True,
)

CALENDARS = (DIM_DATE, DIM_TIME)
DIMENSIONS = (
    DIM_SHIP_METHOD,
    DIM_ADDRESS,
    DIM_CUSTOMER,
    DIM_CUST_ADD,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
)
FACTS = (FACT_ORDER_LINE, FACT_ORDER_LIFE_CYCLE)
TABLES = CALENDARS + DIMENSIONS + FACTS
