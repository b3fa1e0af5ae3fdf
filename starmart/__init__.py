"""A dimensional warehouse for a bookstore, loaded and queried with PySpark."""

from starmart.model.period import Period
from starmart.plans.loader import Loader
from starmart.session import build_session
from starmart.sources.tables import Sources
from starmart.storage.admission import ConstraintError
from starmart.storage.warehouse import Warehouse

__all__ = [
    "ConstraintError",
    "Loader",
    "Period",
    "Sources",
    "Warehouse",
    "build_session",
]
