"""Committees without units, on a few hand-made rows."""

from __future__ import annotations

from builders import write_tables
from orgspark import jobs


def test_committees_linked_to_any_administrative_unit_are_not_listed(spark, tmp_path):
    unit = lambda i, parent, path, level="Department": {"unit_id": i, "parent_id": parent, "name": path.split("\\")[-1], "path": path, "level_title": level}
    root = write_tables(
        spark, str(tmp_path),
        {
            "org_units": [
                unit(1, None, "Northvale Municipality"), unit(2, 1, "Northvale Municipality\\A", "Section level"),
                unit(10, None, "Joint Committees"), unit(11, 10, "Joint Committees\\Own"), unit(12, 10, "Joint Committees\\Section"), unit(13, 10, "Joint Committees\\Empty"),
            ],
            "unit_links": [{"unit1_id": 1, "unit2_id": 11}, {"unit1_id": 12, "unit2_id": 2}],
        },
    )
    assert [r.unit_id for r in jobs.committee_without_units(spark, root).collect()] == [13]
