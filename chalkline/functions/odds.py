"""Price extraction from the odds feed, and conversions between prices and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.values import ColumnOrName, as_column, nan_to_null


def outcome_price(outcomes: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the price of the first outcome whose name matches exactly, or null if none does."""
    outcomes = as_column(outcomes)
    # array_position supports codegen, whereas a higher-order filter does not.
    position = F.array_position(outcomes["name"], as_column(name)).cast("int")
    return nan_to_null(F.get(outcomes["price"], position - 1))


def implied_probability(decimal_odds: ColumnOrName) -> Column:
    """Convert decimal odds to a break-even probability, including the bookmaker's margin."""
    odds = nan_to_null(decimal_odds)
    return F.when(odds > 0, 1 / odds)


def betting_edge(win_prob: ColumnOrName, implied_prob: ColumnOrName) -> Column:
    """Return the win probability minus the probability implied by the odds."""
    return as_column(win_prob) - as_column(implied_prob)


def us_odds(decimal_odds: ColumnOrName) -> Column:
    """Format decimal odds as a moneyline such as ``+112`` or ``-200``.

    Rounds half to even. Returns null unless the odds exceed 1.
    """
    odds = nan_to_null(decimal_odds)
    net_odds = odds - 1
    underdog = F.format_string("+%.0f", F.rint(net_odds * 100))
    favourite = F.format_string("-%.0f", F.rint(100 / net_odds))
    return F.when(odds >= 2, underdog).when(odds > 1, favourite)
