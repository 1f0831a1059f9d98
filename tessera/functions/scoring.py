"""Scalar scoring expressions of the recommender and the linear models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# Interest weight of a user action on an item: click, favourite (spelled as the click
# topic writes it), add to cart and order; items the user has not acted on weigh 0.1
# and any other action 0.0.
ACTION_WEIGHTS = {"click": 0.2, "favorate": 0.0, "add_cart": 0.6, "order": 0.8}
UNSEEN_WEIGHT = 0.1


def action_weight(c) -> Column:
    """Weight of an action name; null (an item the user has not acted on) weighs 0.1."""
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit(UNSEEN_WEIGHT))
    for action, w in ACTION_WEIGHTS.items():
        expr = expr.when(c == action, F.lit(w))
    return expr.otherwise(F.lit(0.0))


def rescale_rating(c, center: float = 2.5) -> list[Column]:
    """A rating centred on ``center``, its binary relevance (> 0) and the centred value
    clamped to [0, 1]."""
    centred = col_of(c) - F.lit(center)
    return [centred.alias("centred"), F.when(centred > 0, 1.0).otherwise(0.0).alias("relevant"),
            F.least(F.greatest(centred, F.lit(0.0)), F.lit(1.0)).alias("clamped")]


def linear_score(x, w) -> Column:
    """Dot product of an array column with a weight array column or list."""
    w_col = F.array(*[F.lit(float(v)) for v in w]) if isinstance(w, (list, tuple)) else col_of(w)
    return F.aggregate(F.zip_with(col_of(x), w_col, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def logistic(z) -> Column:
    """The logistic function ``1 / (1 + e^-z)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(z)))
