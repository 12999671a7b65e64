"""Cube configuration: dimension roles, measure labels and category labels."""

from dataclasses import dataclass

SERIES_KEY = ("table_id", "territory")
SERIES_YEAR_KEY = (*SERIES_KEY, "ref_year")
COUNTRY_TERRITORY = "n1/1"
SOURCE_LABEL = "Serviço de tabelas"


@dataclass(frozen=True)
class DimensionRoles:
    """Mapping of each dimension role to one of a cube's nine dimension slots."""

    territory: int = 1
    period: int = 2
    measure: int = 3
    category: int = 4


@dataclass(frozen=True)
class CubeSpec:
    """Measure and category labels used to compute the indicators.

    ``bands`` are the categories that make up ``total``, in display order. The indicators describe
    the ``focus`` band and compare it with the ``peer`` band. ``default_bands`` is a dashboard's
    initial selection.
    """

    count_measure: str
    share_measure: str
    bands: tuple[str, ...]
    focus: str
    peer: str
    total: str
    default_bands: tuple[str, ...]

    def __post_init__(self) -> None:
        if not {self.focus, self.peer, *self.default_bands} <= set(self.bands):
            raise ValueError("focus, peer and default_bands must be among the bands")
        if len(set(self.members)) != len(self.members):
            raise ValueError("bands and total must all differ")
        if len(self.bands) > 60:
            raise ValueError(
                "at most 60 bands fit the bit masks that record their presence"
            )

    @property
    def members(self) -> tuple[str, ...]:
        """The bands followed by the total."""
        return (*self.bands, self.total)

    def measure(self, metric: str) -> str:
        """Return the measure label for the ``count`` or ``share`` metric."""
        if metric not in ("count", "share"):
            raise ValueError(f"metric must be 'count' or 'share', not {metric!r}")
        return self.count_measure if metric == "count" else self.share_measure


DEFAULT_ROLES = DimensionRoles()

# Labels used in the published tables of households by number of residents.
HOUSEHOLD_SIZE = CubeSpec(
    count_measure="Domicílios",
    share_measure="Distribuição percentual dos domicílios",
    bands=(
        "1 morador",
        "2 moradores",
        "3 moradores",
        "4 moradores",
        "5 moradores",
        "6 moradores ou mais",
    ),
    focus="6 moradores ou mais",
    peer="5 moradores",
    total="Total",
    default_bands=("3 moradores", "4 moradores", "5 moradores", "6 moradores ou mais"),
)
