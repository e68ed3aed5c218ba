"""cardscreen: payment-card transaction screening on Spark.

The package builds a per-card profile from genuine history (a spending
limit and the last known place and time), assembles a keyed card lookup
from the card master and member credit scores, and labels transactions as
``Genuine`` or ``Fraudulent`` from the holder's credit score and the travel
speed since the card's last genuine transaction, in batch and as a stream.

Every job is a function from DataFrames to DataFrames; ``cardscreen.plans``
wires them to the raw tables of a folder.
"""

from cardscreen.settings import ScreeningSettings

__all__ = ["ScreeningSettings"]
