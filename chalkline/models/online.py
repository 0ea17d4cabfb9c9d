"""Weekly online learning: each game is scored before the network is trained on it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.models.blocks import RowBlocks
from chalkline.models.network import Layer, Network, dense_forward_by
from chalkline.models.scaler import apply_scaler
from chalkline.models.training import unflatten_layers, flatten_layers, loss_gradient

LEARNING_RATE = 0.2
# Weekly game count at which the step is halved. Damps noisy updates from weeks with few games.
HALF_STEP_GAMES = 32

# Weeks start on Thursday, matching both the football week and the Unix epoch.
_WEEK_INDEX_SQL = "int(floor(unix_date(game_date) / 7))"


def score_and_train_online(
    games: DataFrame, network: Network, learning_rate: float = LEARNING_RATE
) -> tuple[Column, Network]:
    """Take one distributed gradient step per week of games, in chronological order.

    Returns each game's probability under the weights from before its week, and the final network.
    """
    scaler, layers = network.scaler, network.layers
    sizes = [len(scaler.features), *(len(biases) for _, biases in layers)]
    weeks = sorted(
        week for (week,) in games.selectExpr(_WEEK_INDEX_SQL).distinct().collect()
    )
    networks_by_week: dict[int, Network] = {}
    with RowBlocks(
        apply_scaler(games, scaler), [*scaler.features, "home_win"], _WEEK_INDEX_SQL
    ) as blocks:
        for week in weeks:
            networks_by_week[week] = Network(scaler, layers)
            total = blocks.total(partial(_count_and_gradient, layers), part=week)
            step = learning_rate * total[1:] / (total[0] + HALF_STEP_GAMES)
            layers = unflatten_layers(flatten_layers(layers) - step, sizes)
    return dense_forward_by(F.expr(_WEEK_INDEX_SQL), networks_by_week), Network(
        scaler, layers
    )


def _count_and_gradient(layers: Sequence[Layer], block: np.ndarray) -> np.ndarray:
    return np.r_[len(block), loss_gradient(layers, block[:, :-1], block[:, -1])[1]]
