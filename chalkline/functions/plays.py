"""Play-level boolean flags that never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.values import ColumnOrName, as_column, nan_to_null


def is_play(play_type: ColumnOrName) -> Column:
    """Return whether the play has a type and was not nullified by a penalty."""
    return F.coalesce(as_column(play_type) != "no_play", F.lit(False))


def is_turnover(interception: ColumnOrName, fumble_lost: ColumnOrName) -> Column:
    """Return whether the play had an interception, a lost fumble or both."""
    intercepted, fumbled = (
        F.coalesce(flag, F.lit(0)).cast("int") != 0
        for flag in (interception, fumble_lost)
    )
    return intercepted | fumbled


def is_success(epa: ColumnOrName) -> Column:
    """Return whether expected points added (EPA) is positive. Missing EPA counts as a failure."""
    return F.coalesce(nan_to_null(epa) > 0, F.lit(False))
