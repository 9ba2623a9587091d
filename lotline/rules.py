"""The permit office's business rules, defined as configuration objects that are passed to jobs."""

from dataclasses import dataclass

# Application name recorded on the rows that jobs write to the error tables.
APPLICATION = "geocoder"


@dataclass(frozen=True)
class EligibilityRules:
    """Rules that determine which building projects are eligible for geocoding.

    Attributes:
        cutoff_year: only permits issued after this year are eligible.
        passing_results: the inspection result codes that count as a pass.
        exempt_kind: the trade whose final inspections do not close a project.
    """

    cutoff_year: int = 2014
    passing_results: tuple[str, ...] = ("A", "P")
    exempt_kind: int = 1


@dataclass(frozen=True)
class AlertPolicy:
    """Threshold, schedule and message for alerting a permit desk about permits without a location.

    Attributes:
        max_backlog: the largest backlog that clerks are asked to clear manually.
        hours: the local hours in which an alert may be queued.
        open_minutes: the length of the alert window, measured from the start of each of those hours.
    """

    max_backlog: int = 49
    hours: tuple[int, ...] = (7, 14)
    open_minutes: int = 30
    subject: str = "Permits need a location"
    body: str = (
        "Some permits match neither an address nor a parcel. The unresolved report lists them."
    )


DEFAULT_RULES = EligibilityRules()
DEFAULT_POLICY = AlertPolicy()
