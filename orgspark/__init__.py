"""Spark-native analytics for organisation and workforce data.

The package turns a current-state extract of an organisation (units in trees,
people, employments, manager roles, contacts and directory snapshots) into:

* hierarchy answers: ancestors, inherited committee links, tree anomalies,
  subtree head counts (``orgspark.operators.hierarchy``, ``orgspark.plans.units``);
* a staff directory, flat or nested per person (``orgspark.plans.people``);
* a manager registration audit with change detection between daily runs
  (``orgspark.plans.audit``, ``orgspark.plans.changes``);
* a directory reconciliation plan: account moves, container creations and
  removals (``orgspark.plans.directory``);
* exports to CSV, JSON, nested JSON, XML and HTML (``orgspark.sinks``).

Every public function maps DataFrames to DataFrames; nothing is collected to
the Spark driver except single-row totals and guard checks. Ready-to-run jobs
of (session, extract folder) are in ``orgspark.jobs``; ``python -m orgspark``
runs any of them from a shell.
"""

from orgspark.config import AuditConfig, DirectoryConfig, OrgConfig, ScopeConfig

__all__ = ["AuditConfig", "DirectoryConfig", "OrgConfig", "ScopeConfig"]
