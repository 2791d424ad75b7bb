"""Parameters of a coverage study."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Scope and validation settings for a coverage study.

    Attributes:
        state: Code of the state whose regions are covered.
        tolerance_m: Maximum distance in metres for matching a location outside all regions to the nearest one.
        year: Year of the population estimate.
        focus_region: Code of the region that the findings compare with the state.
        capital: Name of the parent area around the capital.
        rest: Name of the parent area that the capital is compared with.
        strict: Whether a location without a region fails the job instead of being quarantined.
    """

    state: str = "1"
    tolerance_m: float = 10.0
    year: int = 2025
    focus_region: str = "106"
    capital: str = "Greater Corrowen"
    rest: str = "Rest of Veldoria"
    strict: bool = False


DEFAULT_STUDY = StudyConfig()
