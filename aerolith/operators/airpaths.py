"""Air followed back from stations against the hourly winds.

All hours of a day's paths are followed in one task, which holds the winds of that
day only. The nearest wind is searched in a balanced tree of the stations that
measured one in the hour, so the work for a path grows with the depth of the tree
and not with the number of stations around it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerolith.operators.geo import DEFAULT_MAX_KM, EARTH_RADIUS_KM

KM_PER_DEGREE = 111.195
KM_PER_HOUR = 3.6  # at 1 m/s
LEAF_POINTS = 8
# Margin for rounding when points are compared by straight lines, in earth radii.
ROUNDING = 1e-12


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


def _km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def nearest_points(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray,
                   max_km: float = DEFAULT_MAX_KM) -> np.ndarray:
    """For each point, the place in ``to_lat, to_lon`` of the nearest one within ``max_km``, or -1.

    Distances are rounded to 9 decimals of a km; of equal ones the first wins.
    """
    found = np.full(len(lat), -1)
    if not len(lat) or not len(to_lat):
        return found
    points, goals = _on_sphere(lat, lon), _on_sphere(to_lat, to_lon)
    # The goals are halved along their widest side until few are left in each part.
    depth = max(0, int(np.log2(len(goals) / LEAF_POINTS)))
    size = -(-len(goals) // 2 ** depth)
    order = np.resize(np.arange(len(goals)), size * 2 ** depth)  # the last part is filled up with repeats
    boxes = []
    for level in range(depth + 1):
        parts = goals[order].reshape(2 ** level, -1, 3)
        boxes.append((parts.min(axis=1), parts.max(axis=1)))
        if level < depth:
            widest = (boxes[-1][1] - boxes[-1][0]).argmax(axis=1)
            along = np.take_along_axis(parts, widest[:, None, None], axis=2)[..., 0]
            order = np.take_along_axis(order.reshape(2 ** level, -1), along.argsort(axis=1), axis=1).ravel()
    def gap(points: np.ndarray, level: int, part: np.ndarray) -> np.ndarray:
        """Squared distance to the box around a part."""
        low, high = boxes[level]
        out = points - np.clip(points, low[part], high[part])
        return np.einsum("ij,ij->i", out, out)

    # Going down to the nearer half each time finds a goal that is close, if not the closest.
    part = np.zeros(len(points), dtype=int)
    for level in range(1, depth + 1):
        part = 2 * part + (gap(points, level, 2 * part + 1) < gap(points, level, 2 * part))
    leaves = order.reshape(-1, size)
    close = np.sqrt(((goals[leaves[part]] - points[:, None]) ** 2).sum(axis=2).min(axis=1))
    reach = 2 * np.sin(min(max_km / EARTH_RADIUS_KM, np.pi) / 2)
    # Only parts that may hold a closer one are searched.
    limit = (np.minimum(close, reach) + ROUNDING) ** 2
    at, part = np.arange(len(points)), np.zeros(len(points), dtype=int)
    for level in range(1, depth + 1):
        at, part = at.repeat(2), (2 * part[:, None] + np.arange(2)).ravel()
        near = gap(points[at], level, part) <= limit[at]
        at, part = at[near], part[near]
    at, goal = at.repeat(size), leaves[part].ravel()
    near = ((points[at] - goals[goal]) ** 2).sum(axis=1) <= limit[at]
    at, goal = at[near], goal[near]
    km = _km(lat[at], lon[at], to_lat[goal], to_lon[goal])
    at, goal, km = (x[km <= max_km] for x in (at, goal, km))
    ranked = np.lexsort((goal, np.round(km, 9), at))
    at, first = np.unique(at[ranked], return_index=True)
    found[at] = goal[ranked][first]
    return found


def _cells(x: np.ndarray, degrees: float) -> np.ndarray:
    """Number of the cell that holds ``x``, rounded half up to 6 decimals first."""
    return np.floor(np.trunc(x * 1e6 + np.copysign(0.5, x)) / 1e6 / degrees)


def _follow(hours: int, degrees: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def areas(winds: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
        """Cells crossed by the paths of one day, each path counted once in a cell."""
        # Of stations at one point the smaller id comes first and stands for all.
        winds = winds.assign(near=pd.factorize(winds["near"], sort=True)[0]).sort_values(
            ["back", "near"]).drop_duplicates(["back", "near_lat", "near_lon"])
        wind = winds[["near_lat", "near_lon", "east", "north"]].to_numpy(dtype=float)
        ends = np.searchsorted(winds["back"], np.arange(1, hours + 2))
        path = np.arange(len(paths))
        lat, lon = (paths[c].to_numpy(dtype=float) for c in ("lat", "lon"))
        crossed = [(path, _cells(lat, degrees), _cells(lon, degrees))]
        for begin, end in zip(ends, ends[1:]):
            on_map = np.abs(lat) <= 90
            path, lat, lon = path[on_map], lat[on_map], lon[on_map]
            hour = wind[begin:end]
            near = nearest_points(lat, lon, hour[:, 0], hour[:, 1])
            path, lat, lon, near = (x[near >= 0] for x in (path, lat, lon, near))
            step = KM_PER_HOUR / KM_PER_DEGREE
            lat, lon = lat + hour[near, 3] * step, lon + hour[near, 2] * step / np.cos(np.radians(lat))
            crossed.append((path, _cells(lat, degrees), _cells(lon, degrees)))
        cells = pd.DataFrame(dict(zip(("path", "y", "x"), map(np.concatenate, zip(*crossed))))).drop_duplicates()
        polluted = paths["polluted"].to_numpy(dtype=bool)[cells["path"]]
        counts = cells.assign(polluted=polluted).groupby(["y", "x"], as_index=False).agg(
            n_paths=("path", "size"), n_polluted=("polluted", "sum"))
        return pd.DataFrame({"cell_lat": counts["y"] * degrees, "cell_lon": counts["x"] * degrees,
                             "n_paths": counts["n_paths"], "n_polluted": counts["n_polluted"]})
    return areas


def crossed_areas(winds: DataFrame, paths: DataFrame, hours: int, degrees: float) -> DataFrame:
    """Areas that the paths of each day crossed: ``cell_lat, cell_lon, n_paths, n_polluted``, a row for each day.

    ``winds`` has ``day, back`` (hours before the start, from 1), ``near`` (the
    station), ``near_lat, near_lon, east, north``; ``paths`` has ``day, lat, lon, polluted``.
    """
    return winds.groupBy("day").cogroup(paths.groupBy("day")).applyInPandas(
        _follow(hours, degrees), "cell_lat double, cell_lon double, n_paths long, n_polluted long")
