"""Business settings that jobs take as parameters, with their defaults."""

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class FocusInsurer:
    """The insurer that reports highlight, and the brand it belongs to."""

    key: str = "084217"
    name: str = "Coralume Litoral"
    state: str = "CE"
    brand: str = "coralume"
    brand_label: str = "Coralumes"
    peer_type: str = "Cooperativa Médica"


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT_FOCUS = FocusInsurer()

# Facts dated outside this range are quarantined rather than loaded.
DEFAULT_CALENDAR = DateRange(date(2020, 1, 1), date(2026, 12, 31))

# Trial loads use a fixed load timestamp so their results are reproducible and comparable.
TRIAL_LOAD_TIME = datetime(2026, 7, 1, 6, 0, tzinfo=UTC)
