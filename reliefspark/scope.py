"""Report parameters and the domain constants the reports share."""

from __future__ import annotations

from dataclasses import dataclass, field

# Work types left out of most case and value reports.
EXCLUDED_WORK_TYPES = ("mold_remediation", "rebuild", "heating")
# Work types left out of the county and work-type share reports.
EXCLUDED_WORK_TYPES_WIDE = ("mold_remediation", "rebuild", "heating", "shopping", "report")
# Work types left out of donut charts and donut captions.
EXCLUDED_WORK_TYPES_CHARTS = ("mold_remediation", "rebuild", "shopping", "report")

# Organisation id of the platform's own service account, never reported.
EXCLUDED_ORGANIZATION_ID = 89

# Location layers (locations.type_id) and the official boundary import user.
COUNTY_LAYER = 1
CITY_LAYER = 2
POSTAL_LAYER = 3
STATE_LAYER = 4
OFFICIAL_BOUNDARY_CREATOR = 14

# Incident type keys per incident group.
INCIDENT_GROUPS = {
    "Tornado": ("tornado",),
    "Hurricanes & Tropical Storms": ("hurricane", "tropical_storm"),
    "Severe Weather": ("wind", "hail", "flood_tornado_wind", "flood_tstorm"),
    "Snow & Ice": ("snow", "ice_storm"),
    "Fire": ("fire",),
    "Rebuild": ("rebuild",),
    "Earthquake & Volcano": ("earthquake", "volcano"),
    "Flood": ("flood", "mudslide"),
    "Other": ("contaminated_water", "virus"),
}


@dataclass(frozen=True)
class Scope:
    """Which incidents and states a report covers.

    ``incident_ids``: the target incidents, merged into one report.
    ``states``: two-letter state codes for the state and county reports;
    blanks inside a code are ignored.
    ``incident_type``: the incident type whose group drives the history
    reports; ``None`` takes the group of the earliest target.
    ``days``: length of the reporting period per incident.
    ``area_unit``: ``county`` or ``postal``, the areas of the area reports.
    """

    incident_ids: tuple[int, ...] = (21, 22)
    states: tuple[str, ...] = ("MO", "KY", "TX")
    incident_type: str | None = None
    days: int = 60
    area_unit: str = "county"
    seed: int = 42
    sample_cap: int | None = 10_000
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def clean_states(self) -> list[str]:
        return [s.replace(" ", "") for s in self.states if s and s.replace(" ", "")]


DEFAULT_SCOPE = Scope()
