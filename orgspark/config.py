"""Organisation-specific settings, kept out of the operators.

Every prefix, title, class code and date the jobs depend on lives here, so the
same code serves any organisation whose extract has the same layout.
``SNAPSHOT`` holds the values of the bundled extract of the invented
municipality "Northvale" dated 2 March 2026.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from typing import Any


@dataclass(frozen=True)
class ScopeConfig:
    """Which units form the administration."""

    # Units whose path starts with this text (plain prefix, case-sensitive).
    prefix: str = "Northvale Municipality"
    # Unit levels left out of the committee scope; a NULL level is left out too.
    excluded_levels: tuple[str, ...] = ("Section level", "NY1 level")
    # Deepest inheritance chain accepted before the job fails.
    max_depth: int = 100
    # Path prefix of the tree of staff committees.
    committee_prefix: str = "Joint Committees"


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the manager registration audit."""

    # Moment the audit is taken for; expiry and day counts are measured from it.
    as_of: dt.datetime = dt.datetime(2026, 3, 2, 12, 0, 0)
    # An engagement ending before as_of plus this many days is reported.
    days_ahead: int = 21
    # Responsibility class (facet, code) that makes a role subject to the audit.
    responsibility: tuple[str, str] = ("responsibility", "R1")
    # Required manager type class (facet, code).
    manager_type: tuple[str, str] = ("manager_type", "MT1")
    # Required engagement type title of a manager's primary engagement.
    engagement_type: str = "Monthly"
    # Path prefix of closed units.
    retired_prefix: str = "Retired"
    # Name of the top unit; managing it as well is not a finding.
    root_unit_name: str = "Northvale Municipality"
    # Job titles that imply a manager role (exact, case-sensitive).
    manager_titles: tuple[str, ...] = ("Director", "Head", "Manager")
    # Pair every duty row in an outer join, so duties of other responsibilities become nameless findings.
    compat: bool = False
    # Collation for sorting the report by name (for example "da_CI" for Danish order); None sorts by code point.
    name_collation: str | None = None
    # Links to the organisation system's pages.
    person_url: str = "https://hr.northvale.example/person/"
    unit_url: str = "https://hr.northvale.example/unit/"
    unit_url_suffix: str = "#managers"

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def expiry_cutoff(self) -> dt.datetime:
        return self.as_of + dt.timedelta(days=self.days_ahead)


# Human-readable text of each audit rule, in priority order, for reports.
RULE_MESSAGES = {
    "no_engagement": "The manager has no primary engagement with an employee number.",
    "engagement_type": "The manager's primary engagement is not a salaried (monthly) engagement.",
    "expiring": "The manager's primary engagement ends within the warning period or has ended.",
    "retired_unit": "The manager role is registered on a closed unit.",
    "manages_parent": "The manager also manages the parent unit.",
    "manager_type": "The manager role has no or the wrong manager type.",
    "missing_level": "The manager role has no manager level.",
    "title_without_role": "The employee has a manager job title but no manager role.",
    "multiple_managers": "The unit has more than one appraisal-responsible manager.",
}


@dataclass(frozen=True)
class DirectoryConfig:
    """Layout of the account directory that mirrors the organisation."""

    root: str = "OU=Staff,DC=corp,DC=example"
    inactive: str = "OU=New accounts,OU=Staff,DC=corp,DC=example"
    # Containers whose DN contains this component (and everything below them)
    # are never removed.
    exempt_component: str = "OU=DI,"


@dataclass(frozen=True)
class DirectoryNames:
    """Titles used by the staff directory."""

    types: tuple[str, ...] = ("Monthly", "Hourly")
    email_type: str = "Email"
    phone_type: str = "Phone"
    mobile_type: str = "Mobile"
    # Visibility class (facet, code) of the phones listed in the directory.
    phone_visibility: tuple[str, str] = ("visibility", "V1")
    # Visibility class (facet, code) of contacts that anyone may see.
    public_visibility: tuple[str, str] = ("visibility", "V2")
    # Country code left out when phone numbers are compared.
    country_code: str = "+45"
    # Manager level titles and their rank; other titles have no rank.
    level_ranks: tuple[tuple[str, int], ...] = (("Director", 1), ("Head", 2), ("Manager", 3))


@dataclass(frozen=True)
class HistoryConfig:
    """Days of the extracts that are compared with each other."""

    # Day of the earlier extract of engagements.
    earlier: dt.date = dt.date(2025, 9, 1)
    # Day of the current extracts. Until the day before, it is known what happened.
    current: dt.date = dt.date(2026, 3, 2)


@dataclass(frozen=True)
class OrgConfig:
    scope: ScopeConfig = field(default_factory=ScopeConfig)
    audit: AuditConfig = field(default_factory=AuditConfig)
    directory: DirectoryConfig = field(default_factory=DirectoryConfig)
    people: DirectoryNames = field(default_factory=DirectoryNames)
    history: HistoryConfig = field(default_factory=HistoryConfig)


SNAPSHOT = OrgConfig()


def with_settings(cfg: OrgConfig, settings: dict[str, dict[str, Any]]) -> OrgConfig:
    """``cfg`` with the given values, by section and name, as read from a JSON file.

    Lists become tuples, and ``as_of`` is given as ISO date or date and time (a date alone means noon).
    """
    sections = {}
    for section, values in settings.items():
        values = {k: _frozen(v) for k, v in values.items()}
        if isinstance(as_of := values.get("as_of"), str):
            values["as_of"] = dt.datetime.fromisoformat(as_of if len(as_of) > 10 else f"{as_of}T12:00:00")
        if section == "history":
            values = {k: dt.date.fromisoformat(v) if isinstance(v, str) else v for k, v in values.items()}
        sections[section] = replace(getattr(cfg, section), **values)
    return replace(cfg, **sections)


def _frozen(value: Any) -> Any:
    return tuple(_frozen(v) for v in value) if isinstance(value, list) else value
