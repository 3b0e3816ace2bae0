"""Forward and inverse ellipsoidal transverse Mercator projection.

Uses Krüger's series to fourth order in the third flattening (Karney, "Transverse Mercator
with an accuracy of a few nanometers", 2011), which is accurate to a few micrometres within ten
degrees of the central meridian. No datum shift is applied.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from roadplume.functions.formulas import double
from roadplume.functions.geometry import VertexFormula, point

# One row per harmonic, holding the coefficients of n, n², n³ and n⁴.
_SPHERE_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_PLANE_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

Series = tuple[tuple[float, ...], ...]


class Projection(Protocol):
    """Interface for converting a layer's stored coordinates to and from metres."""

    crs: str

    def forward(self) -> list[VertexFormula]:
        """Return the vertex transforms from stored coordinates to metres."""

    def inverse(self) -> list[VertexFormula]:
        """Return the vertex transforms from metres to stored coordinates."""


@dataclass(frozen=True)
class AlreadyMetric:
    """Identity projection for layers already stored in metres in the coordinate system ``crs``."""

    crs: str

    def forward(self) -> list[VertexFormula]:
        """Return an empty list, since no transform is needed."""
        return []

    def inverse(self) -> list[VertexFormula]:
        """Return an empty list, since no transform is needed."""
        return []


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator coordinate system, with lengths in metres and angles in degrees."""

    crs: str
    semi_major_axis: float
    inverse_flattening: float
    central_meridian: float
    scale: float = 1.0
    false_easting: float = 500_000.0
    false_northing: float = 0.0
    origin_latitude: float = 0.0

    def forward(self) -> list[VertexFormula]:
        """Return the transforms from degrees to metres; invalid points get null coordinates."""
        e = double(self._eccentricity)

        def to_conformal(p: str) -> str:
            sin_lat = f"sin(radians({p}.y))"
            return f"""IF(abs({p}.x) <= 180 AND abs({p}.y) <= 90, named_struct(
                'lng', radians({p}.x - {double(self.central_meridian)}),
                'tan_lat', sinh(atanh({sin_lat}) - {e} * atanh({e} * {sin_lat}))), NULL)"""

        def to_spherical(p: str) -> str:
            return point(
                f"asinh(sin({p}.lng) / hypot({p}.tan_lat, cos({p}.lng)))",
                f"atan2({p}.tan_lat, cos({p}.lng))",
            )

        def to_metres(p: str) -> str:
            x, y = self._corrected(p, _SPHERE_TO_PLANE)
            return point(
                f"{double(self.false_easting)} + {double(self._radius)} * ({x})",
                f"{double(self._equator_northing)} + {double(self._radius)} * ({y})",
            )

        return [to_conformal, to_spherical, to_metres]

    def inverse(self) -> list[VertexFormula]:
        """Return the transforms from metres to degrees."""

        def normalize(p: str) -> str:
            return point(
                f"({p}.x - {double(self.false_easting)}) / {double(self._radius)}",
                f"({p}.y - {double(self._equator_northing)}) / {double(self._radius)}",
            )

        def to_spherical(p: str) -> str:
            return point(*self._corrected(p, _PLANE_TO_SPHERE))

        def to_conformal(p: str) -> str:
            return point(
                f"atan2(sinh({p}.x), cos({p}.y))", f"asin(sin({p}.y) / cosh({p}.x))"
            )

        def to_degrees(p: str) -> str:
            terms = (
                f"{c} * sin({k} * {p}.y)"
                for k, c in self._harmonics(_CONFORMAL_TO_GEODETIC)
            )
            return point(
                f"{double(self.central_meridian)} + degrees({p}.x)",
                f"degrees({p}.y + ({' + '.join(terms)}))",
            )

        return [normalize, to_spherical, to_conformal, to_degrees]

    @property
    def _third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _radius(self) -> float:
        """The scaled rectifying radius: projected metres per radian along the central meridian."""
        n = self._third_flattening
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def _eccentricity(self) -> float:
        return 2 * math.sqrt(self._third_flattening) / (1 + self._third_flattening)

    @property
    def _equator_northing(self) -> float:
        """The false northing minus the meridian arc from the equator to the latitude of origin."""
        e = self._eccentricity
        latitude = math.radians(self.origin_latitude)
        isometric = math.asinh(math.tan(latitude)) - e * math.atanh(
            e * math.sin(latitude)
        )
        conformal = math.atan(math.sinh(isometric))
        correction = sum(
            c * math.sin(k * conformal) for k, c in self._coefficients(_SPHERE_TO_PLANE)
        )
        return self.false_northing - self._radius * (conformal + correction)

    def _coefficients(self, series: Series) -> list[tuple[int, float]]:
        """Return each harmonic's angle multiplier and coefficient for this ellipsoid."""
        n = self._third_flattening
        return [
            (2 * j, sum(factor * n**power for power, factor in enumerate(row, 1)))
            for j, row in enumerate(series, 1)
        ]

    def _harmonics(self, series: Series) -> list[tuple[str, str]]:
        return [(double(k), double(c)) for k, c in self._coefficients(series)]

    def _corrected(self, p: str, series: Series) -> tuple[str, str]:
        harmonics = self._harmonics(series)
        dx = " + ".join(
            f"{c} * cos({k} * {p}.y) * sinh({k} * {p}.x)" for k, c in harmonics
        )
        dy = " + ".join(
            f"{c} * sin({k} * {p}.y) * cosh({k} * {p}.x)" for k, c in harmonics
        )
        return f"{p}.x + ({dx})", f"{p}.y + ({dy})"


# Xian 1980 / Gauss-Krüger zone 20, the default projection for measurements in all jobs.
GAUSS_KRUGER_20 = TransverseMercator(
    crs="EPSG:2334",
    semi_major_axis=6_378_140.0,
    inverse_flattening=298.257,
    central_meridian=117.0,
    false_easting=20_500_000.0,
)
