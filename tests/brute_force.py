"""Straightforward single-machine versions of the approach rules, written with
pandas and numpy row by row, used only to check the Spark jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import regex

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)

_EDGE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")


def strip(text):
    return None if text is None else _EDGE.sub("", text)


def vincenty_km(lat1, lon1, lat2, lon2, tol=1e-13, max_iter=200):
    """Vincenty's inverse method, iterated to convergence, one pair at a time."""
    if lat1 is None or lon1 is None or math.isnan(lat1) or math.isnan(lon1):
        return None
    if not (-90 <= lat1 <= 90 and -180 <= lon1 <= 180):
        return None
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    for _ in range(max_iter):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < tol:
            break
    u_sq = c2a * (A * A - B * B) / (B * B)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm * c2sm) - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return B * big_a * (sigma - ds) / 1000.0


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA:
        return None
    return v


def sessions(states: pd.DataFrame, lat0: float, lon0: float, order: str = "record_id", max_km=40.0, gap=3600):
    """(icao24, callsign, session, points in order) of every session near a place."""
    rows = []
    for r in states.itertuples(index=False):
        if r.icao24 is None or r.callsign is None:
            continue
        d = vincenty_km(_none(r.latitude), _none(r.longitude), lat0, lon0)
        if d is None or d > max_km:
            continue
        rows.append(dict(icao24=r.icao24, callsign=strip(r.callsign), t=int(r.snapshot_time), o=getattr(r, order),
                         g=_none(r.on_ground), d=d, alt=_none(r.baro_altitude), vel=_none(r.velocity),
                         vr=_none(r.vertical_rate)))
    tracks: dict = {}
    for p in rows:
        tracks.setdefault((p["icao24"], p["callsign"]), []).append(p)
    for (icao, cs), pts in tracks.items():
        pts.sort(key=lambda p: (p["t"], p["o"]))
        session, prev = 0, None
        found: dict = {}
        for p in pts:
            if prev is None or p["t"] - prev["t"] > gap:
                session += 1
                p["prev_g"] = p["prev_d"] = None
            else:
                p["prev_g"], p["prev_d"] = prev["g"], prev["d"]
            p["session"] = session
            found.setdefault(session, []).append(p)
            prev = p
        for s, sp in found.items():
            yield icao, cs, s, sp


def is_landing(p, landing_km=10.0):
    return p["g"] is True and p["prev_g"] is False and p["d"] <= landing_km


def approach(points, landing_km=10.0):
    """The detected landing of a session and its points up to it, or None."""
    landing = next((p for p in points if is_landing(p, landing_km)), None)
    return landing and (landing, [p for p in points if p["t"] <= landing["t"]])


def approaches(states: pd.DataFrame, lat0: float, lon0: float, airport: str = "LIS",
               order: str = "record_id", max_km=40.0, landing_km=10.0, gap=3600) -> pd.DataFrame:
    """The approaches table by the plain rules, one track at a time."""
    out = []
    for icao, cs, s, sp in sessions(states, lat0, lon0, order, max_km, gap):
        found = approach(sp, landing_km)
        if found is None:
            continue
        landing, app = found
        air = [p for p in app if p["g"] is False]
        ground = [p for p in app if p["g"] is True]
        vrs = [p["vr"] for p in air if p["vr"] is not None]
        out.append(dict(
            airport=airport, icao24=icao, callsign=cs, session=s,
            start_time=min(p["t"] for p in app), landing_time=ground[0]["t"],
            detected=landing["t"], points=len(app), airborne_points=len(air),
            start_distance=app[0]["d"], min_distance=min(p["d"] for p in app),
            start_altitude=air[0]["alt"], last_airborne_altitude=air[-1]["alt"],
            start_velocity=air[0]["vel"], last_airborne_velocity=air[-1]["vel"],
            mean_vertical_rate=(sum(vrs) / len(vrs)) if vrs else None,
        ))
    df = pd.DataFrame(out)
    if df.empty:
        return df
    df["duration_seconds"] = df["landing_time"] - df["start_time"]
    df = df.sort_values(["detected", "icao24", "callsign", "session"]).reset_index(drop=True)
    df["approach_id"] = np.arange(1, len(df) + 1)
    return df
