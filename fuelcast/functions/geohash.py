"""Geohash cells as a native Spark expression (no Python UDF).

A geohash of precision ``p`` has ``5p`` bits that alternate between longitude
and latitude, longitude first.  Each bit halves the current interval, starting
from [-180, 180] and [-90, 90]; a value exactly on a midpoint goes to the lower
half and values beyond the range fall into the nearest edge cell.

Rather than bisecting bit by bit, each axis's cell index is computed directly
as ``ceil((v - min) / span * 2^b) - 1`` clamped to ``[0, 2^b - 1]``.  Rounding
in that formula can miss by one cell for a value within an ulp of a cell edge
(for example a longitude of 1e-300, where ``v + 180`` rounds to 180), so the
index is then checked against the cell's own edges, which are exact doubles,
and moved by one where needed; the result then equals bisection.
The two indexes are interleaved with shifts and masks and cut into base-32
characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _axis_guess(value: Column, low: float, span: float, bits: int) -> Column:
    """Closed-form cell index, clamped to the grid (may miss by one at an edge)."""
    cells = float(1 << bits)
    # Clamped first: far outside the range, the index would not fit a long.
    value = F.least(F.greatest(value, F.lit(low)), F.lit(low + span))
    raw = F.ceil((value - F.lit(low)) * F.lit(cells) / F.lit(span)) - F.lit(1)
    return F.least(F.greatest(raw, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def _axis_fix(value: Column, guess: Column, low: float, span: float, bits: int) -> Column:
    """Move ``guess`` by one cell where ``value`` lies beyond the guessed cell's exact edges.

    A value on an edge belongs to the lower cell.
    """
    last = (1 << bits) - 1
    step = span / float(1 << bits)  # exact: span is 360 or 180 and the cell count a power of two
    lower_edge = F.lit(low) + guess.cast("double") * F.lit(step)
    upper_edge = F.lit(low) + (guess + 1).cast("double") * F.lit(step)
    return (F.when((guess < F.lit(last)) & (value > upper_edge), guess + 1)
            .when((guess > F.lit(0)) & (value <= lower_edge), guess - 1)
            .otherwise(guess))


def _spread_bits(index: Column, bits: int, shift: int) -> Column:
    """Move bit ``i`` of ``index`` to bit ``2i + shift``."""
    out = F.lit(0).cast("long")
    for i in range(bits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(index, i).bitwiseAND(F.lit(1)), 2 * i + shift))
    return out


def with_geohash(df, latitude: str = "latitude", longitude: str = "longitude",
                 out: str = "geohash", precision: int = 5):
    """Add the geohash of (latitude, longitude); null when either is null or NaN.

    The work is split over four projections (guessed cells, exact cells, the
    interleaved code, its characters).  Each intermediate column is used
    several times by the next step, so the optimizer keeps the steps apart
    and the generated code of every step stays small.
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lat, lon = F.col(latitude), F.col(longitude)
    valid = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    staged = df.withColumns({
        "__lon_guess": F.when(valid, _axis_guess(lon, -180.0, 360.0, lon_bits)),
        "__lat_guess": F.when(valid, _axis_guess(lat, -90.0, 180.0, lat_bits)),
    })
    staged = staged.withColumns({
        "__lon_cell": _axis_fix(lon, F.col("__lon_guess"), -180.0, 360.0, lon_bits),
        "__lat_cell": _axis_fix(lat, F.col("__lat_guess"), -90.0, 180.0, lat_bits),
    })
    # Longitude takes the first (most significant) bit, so with an odd bit
    # count its bits sit at the even positions.
    lon_shift, lat_shift = (0, 1) if total % 2 else (1, 0)
    staged = staged.withColumn("__code", _spread_bits(F.col("__lon_cell"), lon_bits, lon_shift)
                               .bitwiseOR(_spread_bits(F.col("__lat_cell"), lat_bits, lat_shift)))
    chars = [F.lit(GEOHASH_ALPHABET).substr(
        F.shiftright(F.col("__code"), 5 * (precision - 1 - j)).bitwiseAND(F.lit(31)) + 1, F.lit(1))
        for j in range(precision)]
    return (staged.withColumn(out, F.when(F.col("__code").isNotNull(), F.concat(*chars)))
            .drop("__lon_guess", "__lat_guess", "__lon_cell", "__lat_cell", "__code"))
