"""Spherical geometry as Column expressions.  Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC = 1.0 / 3600.0


def unit_vector(ra: Column, dec: Column) -> tuple[Column, Column, Column]:
    r, d = F.radians(ra), F.radians(dec)
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def separation_deg(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle separation by the haversine formula (wraps RA, safe at poles)."""
    d1, d2 = F.radians(dec1), F.radians(dec2)
    sdd = F.sin((d2 - d1) / 2)
    sda = F.sin(F.radians(ra2 - ra1) / 2)
    h = sdd * sdd + F.cos(d1) * F.cos(d2) * sda * sda
    return F.degrees(2 * F.asin(F.sqrt(F.least(F.lit(1.0), h))))


def chord(theta_deg: float) -> float:
    """Straight-line distance between two unit vectors ``theta_deg`` apart."""
    return 2.0 * math.sin(math.radians(theta_deg) / 2.0)


def tan_to_sky(x: Column, y: Column, crpix1: Column, crpix2: Column,
               crval1: Column, crval2: Column, cd11: Column, cd12: Column,
               cd21: Column, cd22: Column) -> tuple[Column, Column]:
    """Gnomonic (TAN) projection of 0-based pixels to (ra, dec).

    Intermediate coordinates are ``CD x (p + 1 - CRPIX)`` in degrees; the
    projection is inverted about the reference point (CRVAL1, CRVAL2).
    """
    u = x + 1 - crpix1
    v = y + 1 - crpix2
    xi = F.radians(cd11 * u + cd12 * v)
    eta = F.radians(cd21 * u + cd22 * v)
    a0, d0 = F.radians(crval1), F.radians(crval2)
    denom = F.cos(d0) - eta * F.sin(d0)
    ra = a0 + F.atan2(xi, denom)
    dec = F.atan2(F.sin(d0) + eta * F.cos(d0), F.sqrt(xi * xi + denom * denom))
    ra_deg = F.pmod(F.degrees(ra), F.lit(360.0))
    return ra_deg, F.degrees(dec)
