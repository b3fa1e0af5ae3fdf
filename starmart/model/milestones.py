"""The six statuses that an order can reach, and the snapshot columns that record them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Milestone:
    """An order status, with its key column suffix (``stem``) and its ``time_column`` in reports."""

    status_id: int
    label: str
    stem: str
    time_column: str

    @property
    def date_key(self) -> str:
        """The snapshot column holding the date key of when the milestone was reached."""
        return f"fk_date_{self.stem}"

    @property
    def time_key(self) -> str:
        """The snapshot column holding the time-of-day key, at one-second grain."""
        return f"fk_time_{self.stem}"

    @property
    def keys(self) -> tuple[str, str]:
        """The date and time key columns, which are always set together."""
        return self.date_key, self.time_key


# Status ids and labels match the source order database.
RECEIVED = Milestone(1, "Order Received", "ordered_received", "received_at")
PENDING = Milestone(2, "Pending", "pending", "pending_at")
IN_PROGRESS = Milestone(
    3, "Delivery In Progress", "delivery_in_progress", "in_progress_at"
)
DELIVERED = Milestone(4, "Delivered", "delivered", "delivered_at")
CANCELLED = Milestone(5, "Cancelled", "cancelled", "cancelled_at")
RETURNED = Milestone(6, "Returned", "returned", "returned_at")

OPEN_MILESTONES = (RECEIVED, PENDING, IN_PROGRESS)
CLOSING_MILESTONES = (DELIVERED, CANCELLED, RETURNED)
MILESTONES = OPEN_MILESTONES + CLOSING_MILESTONES
STATUS_IDS = [milestone.status_id for milestone in MILESTONES]
