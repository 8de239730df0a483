"""Directory reconciliation: folding, targets, and the law that a reconciled directory plans nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import frame
from orgspark.config import DirectoryConfig
from orgspark.functions import dn as D
from orgspark.plans import directory as R

CFG = DirectoryConfig()
ROOT = CFG.root


def test_folding_and_target_dn(spark):
    df = spark.createDataFrame(
        [("Org\\Café, Syd",), ("ÉLAN ß",), ("Æble Øst Å",), ("Café",)], "p string"
    )
    got = [r.t for r in df.select(D.path_to_dn(D.fold_name("p"), ROOT).alias("t")).collect()]
    assert got == [
        f"OU=Cafe Syd,OU=Org,{ROOT}",
        f"OU=eLAN ss,{ROOT}",
        f"OU=Æble Øst Å,{ROOT}",
        f"OU=Café,{ROOT}",
    ]


def test_parent_dn_respects_escaped_commas(spark):
    df = spark.createDataFrame([("CN=a\\,b,OU=x,DC=y",), ("DC=y",)], "dn string")
    assert [r.p for r in df.select(D.parent_dn("dn").alias("p")).collect()] == ["OU=x,DC=y", None]


def _account(i, path, container, enabled=True):
    return {"account_id": i, "username": f"u{i}", "dn": f"CN=u{i},{container}", "enabled": enabled, "org_path": path}


def snapshot(spark):
    accounts = [
        _account(1, "Org\\Café, Syd", ROOT),  # needs two new containers
        _account(2, "Org", f"OU=Org,{ROOT}"),  # in place
        _account(3, "Org", f"OU=Old,OU=Legacy,{ROOT}"),  # move
        _account(4, None, ROOT),  # no path
        _account(5, "Org", ROOT, enabled=False),  # disabled at the root
        _account(6, "Solo", f"ou=new accounts,ou=staff,dc=corp,dc=example", enabled=False),  # stays inactive
        _account(7, "Solo", ROOT),  # missing one-level path
    ]
    containers = [
        {"dn": ROOT, "name": "Staff"},
        {"dn": CFG.inactive, "name": "New accounts"},
        {"dn": f"OU=Org,{ROOT}", "name": "Org"},
        {"dn": f"OU=Legacy,{ROOT}", "name": "Legacy"},
        {"dn": f"OU=Old,OU=Legacy,{ROOT}", "name": "Old"},
        {"dn": f"OU=Empty,OU=Legacy,{ROOT}", "name": "Empty"},
        {"dn": f"OU=DI,{ROOT}", "name": "DI"},
        {"dn": f"OU=Kept,OU=DI,{ROOT}", "name": "Kept"},
        {"dn": f"OU=Printers,{ROOT}", "name": "Printers"},
    ]
    objects = [{"dn": f"CN=p1,OU=Printers,{ROOT}", "object_class": "printer"}]
    return accounts, containers, objects


def plans(spark, accounts, containers, objects):
    acc = frame(spark, "dir_accounts", accounts)
    con = frame(spark, "dir_containers", containers)
    obj = frame(spark, "dir_objects", objects)
    moves = R.plan_moves(acc, con, CFG)
    return moves, R.plan_creates(moves, acc, con, CFG), R.plan_prunes(moves, con, obj, CFG)


def test_plans_on_a_small_directory(spark):
    accounts, containers, objects = snapshot(spark)
    moves, creates, prunes = plans(spark, accounts, containers, objects)
    actions = {r.account_id: (r.action, r.target_dn) for r in moves.collect()}
    assert actions == {
        1: ("create_and_move", f"OU=Cafe Syd,OU=Org,{ROOT}"),
        2: ("in_place", f"OU=Org,{ROOT}"),
        3: ("move", f"OU=Org,{ROOT}"),
        4: ("skip_no_path", None),
        5: ("move_inactive", CFG.inactive),
        6: ("skip_inactive", None),
        7: ("create_and_move", f"OU=Solo,{ROOT}"),
    }
    assert {(r.dn, r.parent_dn, r.name, r.display_name, r.depth) for r in creates.collect()} == {
        (f"OU=Cafe Syd,OU=Org,{ROOT}", f"OU=Org,{ROOT}", "Cafe Syd", "Café, Syd", 2),
        (f"OU=Solo,{ROOT}", ROOT, "Solo", "Solo", 1),
    }
    assert [(r.dn, r.depth) for r in prunes.collect()] == [(f"OU=Empty,OU=Legacy,{ROOT}", 2), (f"OU=Old,OU=Legacy,{ROOT}", 2), (f"OU=Legacy,{ROOT}", 1)]


def apply(accounts, containers, objects, moves, creates, prunes):
    """Applies the plans to the snapshot, as the directory would."""
    targets = {r.account_id: r.target_dn for r in moves.collect() if r.action in R.MOVE_ACTIONS}
    new_accounts = []
    for a in accounts:
        a = dict(a)
        if a["account_id"] in targets:
            a["dn"] = f"CN={a['username']},{targets[a['account_id']]}"
        new_accounts.append(a)
    gone = {r.dn.lower() for r in prunes.collect()}
    new_containers = [c for c in containers if c["dn"].lower() not in gone]
    new_containers += [{"dn": r.dn, "name": r.name, "display_name": r.display_name} for r in creates.collect()]
    return new_accounts, new_containers, objects


def test_reconciling_twice_plans_nothing(spark):
    snap = snapshot(spark)
    first = plans(spark, *snap)
    again = plans(spark, *apply(*snap, *first))
    moves, creates, prunes = again
    assert moves.where(F.col("action").isin(*R.MOVE_ACTIONS)).count() == 0
    assert creates.count() == 0
    assert prunes.count() == 0


def test_one_account_and_invalid_username(spark):
    accounts, containers, _ = snapshot(spark)
    acc, con = frame(spark, "dir_accounts", accounts), frame(spark, "dir_containers", containers)
    assert [r.account_id for r in R.plan_moves(acc, con, CFG, username="U3").collect()] == [3]
    assert R.plan_moves(acc, con, CFG, username="nobody").count() == 0


def test_one_account_job_reports_an_unknown_user(spark, sf0001, caplog):
    import logging

    from orgspark import jobs

    with caplog.at_level(logging.WARNING, logger="orgspark"):
        assert jobs.reconcile_one_account(spark, sf0001, username="no-such-user").count() == 0
    assert "invalid username" in caplog.text
    assert jobs.reconcile_one_account(spark, sf0001).count() >= 1
