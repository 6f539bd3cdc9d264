"""Domain-free DataFrame operators, each usable with ``DataFrame.transform``."""

from reelhouse.operators import (  # re-exported modules
    aggregates,
    changes,
    cleansing,
    history,
    joins,
    keys,
    quality,
    sets,
)
from reelhouse.operators.keys import dense_key

__all__ = [
    "aggregates",
    "changes",
    "cleansing",
    "dense_key",
    "history",
    "joins",
    "keys",
    "quality",
    "sets",
]
