"""Box-score formulas on a wide game row (one column per side and count).

``own`` and ``opp`` are the side prefixes, ``W`` or ``L``. Every ratio uses
``safe_div``: a NULL input or a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col, safe_div

# The eleven derived metrics, in output order.
DERIVED_METRICS = ["OffRtg", "DefRtg", "NetRtg", "AstR", "TOR", "TSP", "eFGP",
                   "FTAR", "ORP", "DRP", "RP"]


def _c(side: str, name: str) -> Column:
    return col(f"{side}{name}")


def side_possessions(side: str) -> Column:
    """0.96 * (FGA + TO + 0.44 * FTA - OR) for one side."""
    return F.lit(0.96) * (_c(side, "FGA") + _c(side, "TO")
                          + F.lit(0.44) * _c(side, "FTA") - _c(side, "OR"))


def possessions() -> Column:
    """Pos: the mean of both sides' possession estimates."""
    return (side_possessions("W") + side_possessions("L")) / F.lit(2.0)


def offensive_rating(own: str, pos: Column) -> Column:
    return F.lit(100.0) * safe_div(_c(own, "Score"), pos)


def _ball_events(own: str) -> Column:
    return _c(own, "FGA") + F.lit(0.44) * _c(own, "FTA") + _c(own, "Ast") + _c(own, "TO")


def assist_ratio(own: str) -> Column:
    return F.lit(100.0) * safe_div(_c(own, "Ast"), _ball_events(own))


def turnover_ratio(own: str) -> Column:
    return F.lit(100.0) * safe_div(_c(own, "TO"), _ball_events(own))


def true_shooting(own: str) -> Column:
    return F.lit(100.0) * safe_div(_c(own, "Score"),
                                   F.lit(2.0) * (_c(own, "FGA") + F.lit(0.44) * _c(own, "FTA")))


def effective_field_goal(own: str) -> Column:
    return safe_div(_c(own, "FGM") + F.lit(0.5) * _c(own, "FGM3"), _c(own, "FGA"))


def free_throw_rate(own: str) -> Column:
    return safe_div(_c(own, "FTA"), _c(own, "FGA"))


def offensive_rebound_share(own: str, opp: str) -> Column:
    return safe_div(_c(own, "OR"), _c(own, "OR") + _c(opp, "DR"))


def defensive_rebound_share(own: str, opp: str) -> Column:
    return safe_div(_c(own, "DR"), _c(own, "DR") + _c(opp, "OR"))


def total_rebound_share(own: str, opp: str, as_written: bool = False) -> Column:
    """(OR + DR) / (OR + DR + opp OR + opp DR).

    ``as_written`` reproduces a known slip for the losing side, whose numerator
    adds the winner's offensive rebounds in place of its own.
    """
    all_boards = _c(own, "DR") + _c(own, "OR") + _c(opp, "DR") + _c(opp, "OR")
    if as_written and own == "L":
        mine = _c(own, "DR") + _c(opp, "OR")
    else:
        mine = _c(own, "DR") + _c(own, "OR")
    return safe_div(mine, all_boards)


def side_metrics(own: str, opp: str, pos: Column, as_written: bool = False) -> dict[str, Column]:
    """The eleven derived metrics of side ``own`` given the shared possessions."""
    off = offensive_rating(own, pos)
    deff = offensive_rating(opp, pos)
    return {
        "OffRtg": off,
        "DefRtg": deff,
        "NetRtg": off - deff,
        "AstR": assist_ratio(own),
        "TOR": turnover_ratio(own),
        "TSP": true_shooting(own),
        "eFGP": effective_field_goal(own),
        "FTAR": free_throw_rate(own),
        "ORP": offensive_rebound_share(own, opp),
        "DRP": defensive_rebound_share(own, opp),
        "RP": total_rebound_share(own, opp, as_written),
    }
