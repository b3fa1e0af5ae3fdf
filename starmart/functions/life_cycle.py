"""Expressions over the milestone columns of the order snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at

from starmart.functions.columns import ColumnOrName, as_column, first_match
from starmart.functions.dates import key_to_day, keys_to_seconds, keys_to_timestamp
from starmart.model.milestones import MILESTONES, Milestone


def reached(milestone: Milestone) -> Column:
    """Return whether the order has reached the milestone."""
    return col(milestone.date_key).isNotNull()


def milestone_date(milestone: Milestone) -> Column:
    """Return the date on which the order reached the milestone."""
    return key_to_day(milestone.date_key)


def milestone_timestamp(milestone: Milestone) -> Column:
    """Return the timestamp at which the order reached the milestone, with second precision."""
    return keys_to_timestamp(*milestone.keys)


def seconds_between(start: Milestone, end: Milestone) -> Column:
    """Return the seconds between milestones: negative if reversed, null if either is unreached."""
    return keys_to_seconds(*end.keys) - keys_to_seconds(*start.keys)


def highest_status(milestones: Iterable[Milestone] = MILESTONES) -> Column:
    """Return the highest status id among the given milestones that the order has reached."""
    descending = sorted(milestones, key=lambda milestone: -milestone.status_id)
    return first_match(
        (reached(milestone), milestone.status_id) for milestone in descending
    )


def status_label(status_id: ColumnOrName) -> Column:
    """Map a status id to its label, or to null if the id is unknown."""
    labels = [lit(part) for m in MILESTONES for part in (m.status_id, m.label)]
    return try_element_at(create_map(*labels), as_column(status_id))
