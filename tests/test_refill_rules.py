"""Refill status, stage and score on hand-worked cases.

The cut-off is 2021-06-30 12:00; unless stated, supply is 30 days, expiry
2022-01-01 and there is no renewal.  Expected values are worked out by hand
from the status and score rules.
"""

import datetime as dt

import pytest

from rxlens.plans import fills, refills
from rxlens.sources.io import Sources
from tests.sources_builder import write_sources

AS_OF = dt.datetime(2021, 6, 30, 12, 0)

# case: (label, n refills, fill dates, expiry, extra prescription fields, pet fields)
CASES = [
    ("dead", 5, ["2021-05-01"], "2022-01-01", {}, {"deceased_date": "2021-06-01"}),
    ("onhold", 5, [], "2022-01-01", {"hold_date": "2021-06-01"}, {}),
    ("inprogress", 5, [], "2022-01-01", {}, {}),
    ("complete", 2, ["2021-01-01", "2021-02-01", "2021-03-01"], "2022-01-01", {}, {}),
    ("expired", 5, ["2021-01-01", "2021-02-01"], "2021-06-01", {}, {}),
    ("open_expiring", 5, ["2021-05-01", "2021-05-31"], "2021-07-31", {}, {}),
    ("lost", 11, ["2021-01-01", "2021-01-31"], "2022-01-01", {}, {}),
    ("lost_expiring", 11, ["2021-01-01", "2021-01-31"], "2021-07-31", {}, {}),
    ("open_half_even", 11, ["2021-02-15", "2021-03-17"], "2022-01-01", {}, {}),
    ("zero_supply", 11, ["2021-01-01", "2021-01-31"], "2022-01-01", {"days_supply": 0}, {}),
    ("inactive_pet", 5, ["2021-05-01", "2021-05-31"], "2022-01-01", {}, {"active": "N"}),
]

EXPECTED = {
    "dead": ("Deceased", "Lost", 0),
    "onhold": ("OnHold", "OnHold", 1),
    "inprogress": ("InProgress", "InProgress", 1),
    "complete": ("Complete", "Complete", 90),
    "expired": ("Expired", "Expired", 20),
    "open_expiring": ("Open", "Open", 60),
    "lost": ("Lost", "Lost", 50),
    "lost_expiring": ("Lost", "Lost", 60),
    "open_half_even": ("Open", "Open", 0),
    "zero_supply": ("Open", "Open", 0),
    "inactive_pet": ("Open", "Lost", 0),
    # A completed prescription renewed by a later one for the same pet and drug.
    "renewed": ("Complete", "Complete", 1),
}


def _tables():
    rx, bills, details, pets = [], [], [], []
    bill_id = 5000
    cases = list(CASES) + [("renewed", 1, ["2021-01-01", "2021-02-01"], "2022-01-01", {}, {})]
    for i, (label, n, dates, expiry, extra, pet) in enumerate(cases):
        tran = 1000 + i
        pid = 300 + i
        start = dates[0] if dates else "2021-06-01"
        row = {"tran_id": tran, "rx_id": label, "patient_id": pid, "doctor_id": 50, "drug_id": 7,
               "account_id": 100, "office_id": 2, "no_of_refill": n, "days_supply": 30, "price": 10,
               "qty": 1, "start_date": start, "rx_expire_date": expiry,
               "created_date": f"{start} 09:00:00", "changed_date": f"{start} 09:00:00", "active": "Y"}
        row.update(extra)
        rx.append(row)
        pets.append({"id": pid, "account_id": 100, "office_id": 2, "created_date": "2020-01-01 00:00:00",
                     "active": pet.get("active", "Y"), "deceased_date": pet.get("deceased_date")})
        for f, d in enumerate(dates):
            bill_id += 1
            bills.append({"tran_id": bill_id, "rx_id": tran, "patient_id": pid, "drug_id": 7, "account_id": 100,
                          "fill_number": f, "dispense_date": d, "patient_pay": 12, "sales_tax_amount": 2})
            details.append({"tran_id": bill_id, "created_date": f"{d} 10:00:00"})
    # The renewal of "renewed": same pet and drug, written later.
    rpid = pets[-1]["id"]
    rx.append({"tran_id": 2000, "rx_id": "renewal", "patient_id": rpid, "doctor_id": 50, "drug_id": 7,
               "account_id": 100, "office_id": 2, "no_of_refill": 3, "days_supply": 30, "price": 10, "qty": 1,
               "start_date": "2021-03-01", "rx_expire_date": "2022-03-01", "created_date": "2021-03-01 09:00:00",
               "changed_date": "2021-03-01 09:00:00", "active": "Y", "last_tran_id": 0})
    return {
        "prescription": rx, "bill_header": bills, "bill_detail": details, "patient_master": pets,
        "doctor_master": [{"srno": 50, "created_date": "2019-01-01 00:00:00"}],
        "drug_master": [{"drug_id": 7, "drug": "TESTAMOX 10 MG TABLET", "created_date": "2019-01-01 00:00:00"}],
    }


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("refill_rules"))
    src = Sources(spark, write_sources(spark, folder, _tables()))
    return refills.refill_state(src, AS_OF, fills=fills.fill_fact(src))


def test_every_status_branch(state):
    got = {r["rxno"]: (r["refill_status"], r["opportunity_stage"], r["opportunity_ranking"])
           for r in state.collect()}
    for label, expected in EXPECTED.items():
        assert got[label] == expected, label


def test_measures_of_complete_prescription(state):
    r = state.filter("rxno = 'complete'").first()
    assert r["remaining_refills"] == 0
    assert r["next_refill_date"] is None
    assert r["dispensed_nbr_refills"] == 2
    assert float(r["dispensed_total_amount"]) == 30.0
    assert r["prescription_avg_price"] == pytest.approx(10.0)


def test_next_refill_date_capped_at_expiry(state):
    r = state.filter("rxno = 'open_expiring'").first()
    # last fill 2021-05-31 plus 30 days is 2021-06-30, before the expiry
    assert r["next_refill_date"] == dt.date(2021, 6, 30)
    assert r["remaining_refills"] == 4
