"""Run-wide settings shared by every layer."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The business date used for ages, recency and the silver audit stamp when a
# caller does not choose one.  Fixing it makes repeated runs reproducible.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one warehouse run.

    as_of: business date of the run; silver rows are stamped with it at midnight.
    max_rejects: rows a bronze file may reject before its load fails.
    broadcast_rows: largest dimension, in rows, that is shipped to every task
        instead of being joined through a shuffle.
    """

    as_of: dt.date = DEFAULT_AS_OF
    max_rejects: int = 10
    broadcast_rows: int = 200_000
