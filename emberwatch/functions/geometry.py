"""Planar geometry and map projection as column expressions.

Polygons are stored one row per part as ``rings ARRAY<ARRAY<STRUCT<x, y>>>``
(ring 0 is the shell, later rings are holes, each ring closed). For point
tests a part is turned once into a flat array of edges; a point's position
is then decided with two higher-order functions over those edges:

- on an edge: the cross product is zero and the point lies in the edge's box;
- inside: an even number of edge crossings of a ray to the east means outside
  (even-odd rule over shell and holes together, so holes are excluded).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_SQL = (
    "flatten(transform({rings}, r -> CASE WHEN size(r) < 2 THEN array() ELSE "
    "transform(sequence(1, size(r) - 1), i -> named_struct("
    "'x1', r[i - 1].x, 'y1', r[i - 1].y, 'x2', r[i].x, 'y2', r[i].y)) END))"
)


def ring_edges(rings: str = "rings") -> Column:
    """Flat array of ``struct(x1, y1, x2, y2)`` edges over all rings of a part."""
    return F.expr(EDGE_SQL.format(rings=rings))


def _on_edge_sql(edges: str, px: str, py: str) -> str:
    return (
        f"exists({edges}, e -> (e.x2 - e.x1) * ({py} - e.y1) = (e.y2 - e.y1) * ({px} - e.x1) "
        f"AND {px} >= least(e.x1, e.x2) AND {px} <= greatest(e.x1, e.x2) "
        f"AND {py} >= least(e.y1, e.y2) AND {py} <= greatest(e.y1, e.y2))"
    )


def _crossings_sql(edges: str, px: str, py: str) -> str:
    return (
        f"aggregate({edges}, 0, (acc, e) -> acc + CASE WHEN (e.y1 > {py}) <> (e.y2 > {py}) THEN "
        f"CASE WHEN {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END "
        f"ELSE 0 END)"
    )


def point_predicate_sql(predicate: str, edges: str, px: str, py: str) -> str:
    """SQL text testing point (px, py) against a part's edges.

    ``covers``: inside or on any ring edge (hole edges included).
    ``contains``: strictly inside, not on any edge and not in a hole.
    """
    on_edge = _on_edge_sql(edges, px, py)
    inside = f"({_crossings_sql(edges, px, py)} % 2 = 1)"
    if predicate == "covers":
        return f"({on_edge} OR {inside})"
    if predicate == "contains":
        return f"(NOT {on_edge} AND {inside})"
    raise ValueError(f"unknown predicate {predicate!r}")


# --- transverse Mercator ---------------------------------------------------
#
# Forward projection on the WGS 84 ellipsoid with the Krueger series to third
# order in the third flattening n (Karney 2011), accurate to well under a
# millimetre within a UTM zone. UTM zone 43 north: central meridian 75 E,
# scale 0.9996, false easting 500,000 m, false northing 0.

WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563


def tm_constants():
    n = WGS84_F / (2.0 - WGS84_F)
    big_a = WGS84_A / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)
    alpha = (
        n / 2.0 - 2.0 * n**2 / 3.0 + 5.0 * n**3 / 16.0,
        13.0 * n**2 / 48.0 - 3.0 * n**3 / 5.0,
        61.0 * n**3 / 240.0,
    )
    ecc = 2.0 * math.sqrt(n) / (1.0 + n)
    return big_a, alpha, ecc


def utm_columns(
    lon: Column | str,
    lat: Column | str,
    central_meridian: float = 75.0,
    k0: float = 0.9996,
    false_easting: float = 500000.0,
    false_northing: float = 0.0,
) -> tuple[Column, Column]:
    """(easting, northing) in metres of longitude/latitude degrees."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    big_a, alpha, ecc = tm_constants()
    phi = F.radians(lat)
    dlam = F.radians(lon - F.lit(central_meridian))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(ecc) * F.atanh(F.lit(ecc) * sin_phi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    east_sum = eta
    north_sum = xi
    for j, a_j in enumerate(alpha, start=1):
        east_sum = east_sum + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north_sum = north_sum + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    easting = F.lit(false_easting) + F.lit(k0 * big_a) * east_sum
    northing = F.lit(false_northing) + F.lit(k0 * big_a) * north_sum
    return easting, northing


def utm_inverse_columns(
    easting: Column | str,
    northing: Column | str,
    central_meridian: float = 75.0,
    k0: float = 0.9996,
    false_easting: float = 500000.0,
    false_northing: float = 0.0,
) -> tuple[Column, Column]:
    """(lon, lat) degrees of UTM metres, by the inverse Krueger series."""
    e = F.col(easting) if isinstance(easting, str) else easting
    nn = F.col(northing) if isinstance(northing, str) else northing
    n = WGS84_F / (2.0 - WGS84_F)
    big_a = tm_constants()[0]
    beta = (
        n / 2.0 - 2.0 * n**2 / 3.0 + 37.0 * n**3 / 96.0,
        n**2 / 48.0 + n**3 / 15.0,
        17.0 * n**3 / 480.0,
    )
    delta = (
        2.0 * n - 2.0 * n**2 / 3.0 - 2.0 * n**3,
        7.0 * n**2 / 3.0 - 8.0 * n**3 / 5.0,
        56.0 * n**3 / 15.0,
    )
    xi = (nn - F.lit(false_northing)) / F.lit(k0 * big_a)
    eta = (e - F.lit(false_easting)) / F.lit(k0 * big_a)
    xi_p, eta_p = xi, eta
    for j, b_j in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d_j in enumerate(delta, start=1):
        phi = phi + F.lit(d_j) * F.sin(F.lit(2.0 * j) * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lam) + F.lit(central_meridian), F.degrees(phi)
