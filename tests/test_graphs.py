"""Renewal lineage and practice components against plain walks over built
rows and the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from rxlens.plans.graph import practice_components
from rxlens.plans.lineage import renewal_lineage
from rxlens.sources.io import Sources


def _walk(rows):
    parent = {t: p for t, _, p in rows}
    ids = set(parent)
    rxno = {t: r for t, r, _ in rows}
    out = {}
    for t in ids:
        seen, cur, depth = {t}, t, 0
        while True:
            p = parent[cur]
            if p in (None, 0) or p not in ids:
                out[t] = (cur, rxno[cur], depth)
                break
            if p in seen:
                out[t] = (None, None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_lineage_on_built_chains(spark):
    rows = [(1, "a", None), (2, "b", 1), (3, "c", 2), (4, "d", 3), (5, "e", 0), (6, "f", 99),
            (7, "g", 8), (8, "h", 7), (9, "i", 8), (10, "j", 10), (11, "k", 4)]
    df = spark.createDataFrame(rows, "tran_id bigint, rx_id string, last_tran_id bigint")
    got = {r["tran_id"]: (r["root_tran_id"], r["root_rxno"], r["depth"]) for r in renewal_lineage(df).collect()}
    assert got == _walk(rows)
    assert got[11] == (1, "a", 4) and got[9] == (None, None, None)


def test_lineage_on_prescriptions(spark, sf01):
    p = Sources(spark, sf01).prescription.select("tran_id", "rx_id", "last_tran_id")
    got = {r["tran_id"]: (r["root_tran_id"], r["root_rxno"], r["depth"]) for r in renewal_lineage(p).collect()}
    assert got == _walk([tuple(r) for r in p.collect()])


def _components(doctors):
    parent = {d["srno"]: d["srno"] for d in doctors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for d in doctors:
        phone = None if None in (d["phone11"], d["phone12"], d["phone13"]) else d["phone11"] + d["phone12"] + d["phone13"]
        addr = (d["address"] or "").strip().lower()
        keys = []
        if phone:
            keys.append(("p", phone))
        if addr and d["zip"] is not None:
            keys.append(("a", d["zip"], addr))
        for k in keys:
            if k in by_key:
                union(by_key[k], d["srno"])
            else:
                by_key[k] = d["srno"]
    roots = {d["srno"]: find(d["srno"]) for d in doctors}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {s: (r, sizes[r]) for s, r in roots.items()}


def test_practice_components_match_union_find(spark, sf01):
    doctors = Sources(spark, sf01).doctor_master
    got = {r["doctor_id"]: (r["component_id"], r["component_size"])
           for r in practice_components(doctors).collect()}
    assert got == _components([r.asDict() for r in doctors.collect()])


def test_practice_components_chain_through_vets(spark):
    # Made-up vets: 1-2 share a phone, 2-3 share an address, 4 is alone.
    rows = [(1, 10, "555", "1", "2", "1 Elm St"), (2, 10, "555", "1", "2", "9 Oak Rd"),
            (3, 10, None, None, None, " 9 oak rd"), (4, 11, "777", "0", "0", "9 Oak Rd")]
    df = spark.createDataFrame(rows, "srno bigint, zip bigint, phone11 string, phone12 string, phone13 string, "
                                     "address string").withColumn("created_date", F.lit(dt.datetime(2020, 1, 1)))
    got = {r["doctor_id"]: (r["component_id"], r["component_size"]) for r in practice_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
