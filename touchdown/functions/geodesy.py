"""Distances on the WGS-84 ellipsoid as native Spark expressions.

The exact distance is Vincenty's inverse solution (1975).  Its iteration is
unrolled into a short chain of projections, two per step, so every quantity is
computed once per row inside whole-stage codegen; a single Column expression
cannot do that, because inlining the steps grows the tree exponentially.
Radius tests therefore do not filter on the chained column: ``within_km`` is
an error-bounded closed form (the ellipsoid chord bent to an arc) that falls
back to a compact Vincenty fold only in a thin band around the radius, so it
stays small wherever Catalyst pushes it.

Formulas are written once as SQL text over named inputs and parsed by Spark,
which keeps plan construction cheap however long the formula.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Mean Earth radius (km) that bends the chord between two points to an arc.
MEAN_RADIUS_KM = 6371.0088

# Vincenty's lambda contracts by about f per step.  After four steps the relative error is
# below 2e-10 for points up to 160 degrees apart, and grows fast beyond.
VINCENTY_STEPS = 4
OPPOSITE_COSINE = math.cos(math.radians(160))
# Halvings that find the course between nearly opposite points, and the nodes and weights of
# the Gauss-Legendre rule for the integrals along it.
HALVINGS = 55
NODES = list(zip(*np.polynomial.legendre.leggauss(12)))

# The chord-to-arc formula stays within CHORD_ERROR_KM of the ellipsoidal distance for
# pairs up to CHORD_EXACT_KM apart, and within CHORD_ERROR_SHARE of it up to a quarter of
# the globe.  Closer to a radius than this, the exact distance decides.
CHORD_ERROR_KM, CHORD_EXACT_KM = 1e-3, 200.0
CHORD_ERROR_SHARE, QUARTER_KM = 0.01, 9500.0

_F = f"{WGS84_F!r}D"
_E2P = f"{(WGS84_A**2 - WGS84_B**2) / WGS84_B**2!r}D"


def _num(x: float) -> str:
    return f"{float(x)!r}D"


def _name(c) -> str:
    """SQL text of a column name or a number."""
    if isinstance(c, (int, float)):
        return f"CAST({_num(c)} AS DOUBLE)"
    return f"`{c}`" if c.isidentifier() else c


def _valid_sql(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon})"
        f" AND {lat} BETWEEN -90.0D AND 90.0D AND {lon} BETWEEN -180.0D AND 180.0D)"
    )


def _setup_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> dict[str, str]:
    """Reduced latitudes and the longitude difference; an invalid first point
    gives nulls, which every later step carries through."""
    u1 = f"atan({_num(1 - WGS84_F)} * tan(radians(CASE WHEN {_valid_sql(lat1, lon1)} THEN {lat1} END)))"
    u2 = f"atan({_num(1 - WGS84_F)} * tan(radians({lat2})))"
    return {
        "su1": f"sin({u1})",
        "cu1": f"cos({u1})",
        "su2": f"sin({u2})",
        "cu2": f"cos({u2})",
        "big_l": f"radians({lon2} - {lon1})",
    }


def _sphere_sql(c) -> dict[str, str]:
    """sin lambda, sin sigma and cos sigma from the current lambda."""
    sl, cl = f"sin({c('lam')})", f"cos({c('lam')})"
    return {
        "sl": sl,
        "ss": f"sqrt(pow({c('cu2')} * {sl}, 2) + pow({c('cu1')} * {c('su2')} - {c('su1')} * {c('cu2')} * {cl}, 2))",
        "cs": f"({c('su1')} * {c('su2')} + {c('cu1')} * {c('cu2')} * {cl})",
    }


def _alpha_sql(c) -> tuple[str, str, str, str]:
    ss, cs = c("ss"), c("cs")
    sigma = f"atan2({ss}, {cs})"
    sin_alpha = f"(CASE WHEN {ss} = 0 THEN 0.0D ELSE {c('cu1')} * {c('cu2')} * {c('sl')} / {ss} END)"
    cos2_alpha = f"(1.0D - {sin_alpha} * {sin_alpha})"
    cos_2sm = f"(CASE WHEN {cos2_alpha} = 0 THEN 0.0D ELSE {cs} - 2.0D * {c('su1')} * {c('su2')} / {cos2_alpha} END)"
    return sigma, sin_alpha, cos2_alpha, cos_2sm


def _next_lambda_sql(c) -> dict[str, str]:
    ss, cs = c("ss"), c("cs")
    sigma, sin_alpha, cos2_alpha, cos_2sm = _alpha_sql(c)
    big_c = f"({_F} / 16.0D * {cos2_alpha} * (4.0D + {_F} * (4.0D - 3.0D * {cos2_alpha})))"
    lam = (
        f"({c('big_l')} + (1.0D - {big_c}) * {_F} * {sin_alpha} * ({sigma} + {big_c} * {ss}"
        f" * ({cos_2sm} + {big_c} * {cs} * (-1.0D + 2.0D * {cos_2sm} * {cos_2sm}))))"
    )
    return {"lam": lam}


def _length_sql(c) -> dict[str, str]:
    ss, cs = c("ss"), c("cs")
    sigma, _sin_alpha, cos2_alpha, cos_2sm = _alpha_sql(c)
    u2 = f"({cos2_alpha} * {_E2P})"
    big_a = f"(1.0D + {u2} / 16384.0D * (4096.0D + {u2} * (-768.0D + {u2} * (320.0D - 175.0D * {u2}))))"
    big_b = f"({u2} / 1024.0D * (256.0D + {u2} * (-128.0D + {u2} * (74.0D - 47.0D * {u2}))))"
    c2 = f"({cos_2sm} * {cos_2sm})"
    delta = (
        f"({big_b} * {ss} * ({cos_2sm} + {big_b} / 4.0D * ({cs} * (-1.0D + 2.0D * {c2})"
        f" - {big_b} / 6.0D * {cos_2sm} * (-3.0D + 4.0D * {ss} * {ss}) * (-3.0D + 4.0D * {c2}))))"
    )
    return {"km": f"({_num(WGS84_B / 1000.0)} * {big_a} * ({sigma} - {delta}))"}


def _let(value: str, name: str, body: str) -> str:
    """SQL of ``body`` with ``name`` standing for ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _opposite_sql(c) -> str:
    """Distance (km) between nearly opposite points, where Vincenty's iteration
    does not converge.

    The start is the point farther from the equator, on the southern side.  The
    longitude that a geodesic gains until it reaches the other latitude then
    rises with its course at the start, so halving finds the course.  Longitude
    and length are integrals over the auxiliary sphere.  What the longitude still
    lacks is made up by its effect on the length."""
    swap, sign = f"{c('cu1')} > {c('cu2')}", f"-signum(CASE WHEN {c('cu1')} > {c('cu2')} THEN {c('su2')} ELSE {c('su1')} END)"
    ends = (
        f"named_struct('s1', -greatest(abs({c('su1')}), abs({c('su2')})), 'c1', least({c('cu1')}, {c('cu2')}),"
        f" 's2', {sign} * CASE WHEN {swap} THEN {c('su1')} ELSE {c('su2')} END, 'c2', greatest({c('cu1')}, {c('cu2')}),"
        f" 'l', abs(pmod({c('big_l')} + pi(), 2.0D * pi()) - pi()))"
    )
    nodes = "array(" + ", ".join(f"named_struct('x', {_num(x)}, 'w', {_num(w)})" for x, w in NODES) + ")"
    root = "sqrt(1.0D + k.k2 * pow(sin(k.middle + k.half * n.x), 2))"
    sums = _let(root, "r", f"named_struct('way', a.way + n.w * r, 'turn', a.turn + n.w * {_num(2 - WGS84_F)} / (1.0D + {_num(1 - WGS84_F)} * r))")
    integrals = f"aggregate({nodes}, named_struct('way', 0.0D, 'turn', 0.0D), (a, n) -> {sums})"
    result = (
        "named_struct('way', k.half * i.way, 'sa', g.sa, 'l', atan2(g.sa * sin(g.to), cos(g.to)) - atan2(g.sa * sin(g.from), cos(g.from))"
        f" - {_F} * g.sa * k.half * i.turn)"
    )
    arc = f"named_struct('k2', {_E2P} * (1.0D - g.sa * g.sa), 'half', (g.to - g.from) / 2.0D, 'middle', (g.to + g.from) / 2.0D)"
    legs = (
        "named_struct('sa', sin(course) * p.c1, 'from', -abs(atan2(p.s1, cos(course) * p.c1)),"
        " 'to', atan2(p.s2, sqrt(greatest(0.0D, pow(cos(course) * p.c1, 2) + p.c2 * p.c2 - p.c1 * p.c1))))"
    )
    along = _let(legs, "g", _let(arc, "k", _let(integrals, "i", result)))
    halve = _let("(b.lo + b.hi) / 2.0D", "course", _let(f"{along}.l < p.l", "short", "named_struct('lo', if(short, course, b.lo), 'hi', if(short, b.hi, course))"))
    found = f"aggregate(sequence(1, {HALVINGS}), named_struct('lo', 0.0D, 'hi', pi()), (b, step) -> {halve}, b -> b.hi)"
    length = f"{_num(WGS84_B / 1000)} * e.way + {_num(WGS84_A / 1000)} * e.sa * (p.l - e.l)"
    return _let(ends, "p", _let(found, "course", _let(along, "e", length)))


def valid_position(lat, lon) -> Column:
    """True when both coordinates are present, not NaN and in range."""
    return F.expr(_valid_sql(_name(lat), _name(lon)))


def real_position(lat="latitude", lon="longitude") -> Column:
    """A valid position other than exactly 0/0, which is a decoder fault."""
    return valid_position(lat, lon) & ((F.col(lat) != 0) | (F.col(lon) != 0))


def with_geodesic_km(
    df: DataFrame,
    out: str,
    lat1="latitude",
    lon1="longitude",
    lat2=None,
    lon2=None,
    steps: int = VINCENTY_STEPS,
    anywhere: bool = True,
) -> DataFrame:
    """Add column ``out``: the WGS-84 ellipsoidal distance in km from
    (lat1, lon1) to (lat2, lon2); null for a missing, NaN or out-of-range first
    position.

    Each argument is a column name or a number (an airport point becomes
    literals that Catalyst folds).  Each step of Vincenty's iteration is two
    projections, fused again by codegen.  The relative error is below 1e-9
    everywhere, and about 1e-11 up to a quarter of the globe.  Nearly opposite
    points take a slower way, which pairs known to be closer than 17,000 km can
    leave out (``anywhere=False``)."""
    lat1, lon1, lat2, lon2 = map(_name, (lat1, lon1, lat2, lon2))
    prefix = f"__{out}_"

    def c(name):
        return f"`{prefix}{name}`"

    setup = _setup_sql(lat1, lon1, lat2, lon2)
    base = [F.col(f"`{x}`") for x in df.columns]
    fixed = [F.col(c(k)) for k in setup]
    cur = df.select(*base, *[F.expr(v).alias(prefix + k) for k, v in setup.items()])
    cur = cur.select(*base, *fixed, F.col(c("big_l")).alias(prefix + "lam"))
    stages = [_sphere_sql, _next_lambda_sql] * steps + [_sphere_sql, _length_sql]
    live: list[str] = ["lam"]
    for stage in stages:
        new = stage(c)
        carried = [F.col(c(k)) for k in live if k not in new]
        cur = cur.select(*base, *fixed, *carried, *[F.expr(v).alias(prefix + k) for k, v in new.items()])
        live = [k for k in live if k not in new] + list(new)
    if not anywhere:
        return cur.select(*base, F.col(c("km")).alias(out))
    apart = f"{c('su1')} * {c('su2')} + {c('cu1')} * {c('cu2')} * cos({c('big_l')})"
    far = f"CASE WHEN {apart} < {_num(OPPOSITE_COSINE)} THEN {_opposite_sql(c)} ELSE {c('km')} END"
    return cur.select(*base, F.expr(far).alias(out))


def _ecef_sql(lat: str, lon: str) -> tuple[str, str, str]:
    """Earth-centred x, y and z (km) of a point on the ellipsoid."""
    n = f"({_num(WGS84_A / 1000.0)} / sqrt(1.0D - {_num(WGS84_E2)} * pow(sin(radians({lat})), 2)))"
    return (
        f"{n} * cos(radians({lat})) * cos(radians({lon}))",
        f"{n} * cos(radians({lat})) * sin(radians({lon}))",
        f"{n} * {_num(1 - WGS84_E2)} * sin(radians({lat}))",
    )


def earth_centred_km(lat, lon) -> list[Column]:
    """Earth-centred x, y and z (km) of a position on the ellipsoid."""
    return [F.expr(axis) for axis in _ecef_sql(_name(lat), _name(lon))]


def _chord_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    (x1, y1, z1), (x2, y2, z2) = _ecef_sql(lat1, lon1), _ecef_sql(lat2, lon2)
    chord = f"sqrt(pow({x1} - ({x2}), 2) + pow({y1} - ({y2}), 2) + pow({z1} - ({z2}), 2))"
    r2 = _num(2 * MEAN_RADIUS_KM)
    return f"(CASE WHEN {_valid_sql(lat1, lon1)} THEN {r2} * asin(least({chord} / {r2}, 1.0D)) END)"


def _fold_sql(lat1: str, lon1: str, lat2: str, lon2: str, steps: int) -> str:
    setup = _setup_sql(lat1, lon1, lat2, lon2)

    def acc(name):
        return f"acc.{name}"

    sphere = _sphere_sql(acc)

    def inline(name):
        # Sphere quantities written out in terms of acc.lam.
        return f"({sphere[name]})" if name in sphere else acc(name)

    keep = ", ".join(f"'{k}', acc.{k}" for k in setup)
    step = _next_lambda_sql(inline)["lam"]
    length = _length_sql(inline)["km"]
    init = ", ".join(f"'{k}', {v}" for k, v in setup.items())
    return (
        f"(CASE WHEN {_valid_sql(lat1, lon1)} THEN aggregate(sequence(1, {steps}),"
        f" named_struct({init}, 'lam', {setup['big_l']}),"
        f" (acc, i) -> named_struct({keep}, 'lam', {step}),"
        f" acc -> {length}) END)"
    )


def vincenty_fold_km(lat1, lon1, lat2, lon2, steps: int = VINCENTY_STEPS) -> Column:
    """Vincenty's distance (km) as one compact Column: the iteration is an
    ``aggregate`` fold over a constant array.  Interpreted, hence far slower
    than ``with_geodesic_km``; meant for the few rows a closed form cannot decide."""
    return F.expr(_fold_sql(*map(_name, (lat1, lon1, lat2, lon2)), steps))


def within_km(lat1, lon1, lat2, lon2, radius_km) -> Column:
    """True when the ellipsoidal distance is at most ``radius_km`` (edge
    included); false for a null or invalid position.  The closed form decides
    outside a band around the radius that grows with it, the fold inside it;
    beyond a quarter of the globe the fold decides alone."""
    a = list(map(_name, (lat1, lon1, lat2, lon2)))
    r = _name(radius_km)
    approx = _chord_sql(*a)
    band = (
        f"(CASE WHEN {r} <= {_num(CHORD_EXACT_KM)} THEN {_num(CHORD_ERROR_KM)}"
        f" WHEN {r} <= {_num(QUARTER_KM)} THEN {r} * {_num(CHORD_ERROR_SHARE)} ELSE {_num(1e9)} END)"
    )
    return F.expr(
        f"coalesce(CASE WHEN {approx} <= {r} - {band} THEN true"
        f" WHEN {approx} > {r} + {band} THEN false"
        f" ELSE {_fold_sql(*a, VINCENTY_STEPS)} <= {r} END, false)"
    )


def bbox_prefilter(lat, lon, lat0: float, lon0: float, radius_km: float) -> Column:
    """A conservative latitude/longitude box around a fixed point that holds
    every point within ``radius_km``, also across the 180th meridian and over a
    pole.  Plain comparisons, so Parquet scans can skip row groups with it; the
    exact test follows."""
    lat, lon = (F.col(x) if isinstance(x, str) else x for x in (lat, lon))
    # A degree of latitude is at least 110.5 km; 110 leaves a margin.
    dlat = radius_km / 110.0 + 0.01
    max_lat = abs(lat0) + dlat
    in_band = lat.between(lat0 - dlat, lat0 + dlat)
    dlon = 180.0 if max_lat >= 89.9 else radius_km / (110.0 * math.cos(math.radians(max_lat))) + 0.01
    if dlon >= 180:
        return in_band
    west, east = lon0 - dlon, lon0 + dlon
    if west < -180:
        return in_band & ((lon >= west + 360) | (lon <= east))
    if east > 180:
        return in_band & ((lon >= west) | (lon <= east - 360))
    return in_band & lon.between(west, east)
