"""Parsers for encoded string fields: seed labels, matchup ids, hand-typed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What is trimmed from hand-typed fields: blank, tab, line ends, vertical tab, form feed and no-break space.
WHITE_SPACE = " \t\n\r\v\f\u00a0"


def strip(c: Column) -> Column:
    """Trim all white space on both sides; ``trim`` alone takes blanks only."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def seed_number(seed: Column) -> Column:
    """Characters 2-3 of a seed label as an integer: 'W16a' -> 16, 'X01' -> 1."""
    return F.substring(seed, 2, 2).cast("int")


def seed_region(seed: Column) -> Column:
    return F.substring(seed, 1, 1)


def seed_play_in(seed: Column) -> Column:
    """True when a letter follows the two seed digits ('W16a', 'X11b')."""
    return F.substring(seed, 4, 1).rlike("^[A-Za-z]$")


_DIGITS = "^[0-9]+$"


def matchup_parts(id_col: Column) -> dict[str, Column]:
    """Split '<season>_<team1>_<team2>' into checked parts.

    Valid when the id splits on '_' into exactly three parts and every part,
    trimmed of white space, is ASCII digits. Invalid ids give NULL parts.
    """
    parts = F.split(F.coalesce(id_col, F.lit("")), "_")
    trimmed = [strip(F.get(parts, i)) for i in range(3)]
    valid = (F.size(parts) == 3)
    for p in trimmed:
        valid = valid & F.coalesce(p.rlike(_DIGITS), F.lit(False))
    out = {"valid": valid}
    for name, p in zip(["Season", "Team1", "Team2"], trimmed):
        out[name] = F.when(valid, p.try_cast("int"))
    return out


def normalise_label(c: Column) -> Column:
    """Trim white space and lower-case a hand-typed class label: ' Vinyl' -> 'vinyl'."""
    return F.lower(strip(c))


def normalise_venue(c: Column) -> Column:
    """Trim, upper-case and keep the first character: 'Neutral', ' n', 'N' -> 'N'."""
    return F.substring(F.upper(strip(c)), 1, 1)
