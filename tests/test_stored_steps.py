"""Jobs of several steps store what later steps read, and no more."""

from rxlens import jobs, ops_jobs
from rxlens.plans import history, refills
from tests.sources_builder import write_sources


def test_status_history_stores_only_the_columns_it_reads(spark, tmp_path, monkeypatch):
    kept = {}
    monkeypatch.setattr(jobs, "stored", lambda df, folder, name: kept.setdefault(name, df))
    jobs.refill_status_history_job(spark, write_sources(spark, str(tmp_path), {}))
    assert kept["fill_fact"].columns == refills.FILL_COLUMNS
    assert kept["refill_state"].columns == history.STATE_COLUMNS


def test_weekly_snapshot_reads_the_history_once_and_does_not_store_it(spark, sf001, monkeypatch):
    kept, store = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, folder, name: kept.append(name) or store(df, folder, name))
    plan = jobs.refill_status_weekly_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert kept == ["fill_fact", "refill_state"] and plan.count("lead(") == 1


def test_monthly_snapshot_is_stored_and_its_history_is_not(spark, sf001, monkeypatch):
    kept, store = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, folder, name: kept.append(name) or store(df, folder, name))
    jobs.refill_status_monthly_job(spark, sf001)
    assert kept == ["fill_fact", "refill_state", "refill_status_monthly"]


def test_table_equality_stores_only_the_columns_it_reads(spark, tmp_path, monkeypatch):
    kept = {}
    monkeypatch.setattr(ops_jobs, "stored", lambda df, folder, name: kept.setdefault(name, df))
    ops_jobs.check_table_equality_job(spark, write_sources(spark, str(tmp_path), {}))
    assert kept["fills"].columns == refills.FILL_COLUMNS


def test_lapse_model_finds_the_renewal_chains_once(spark, sf001, monkeypatch):
    found, chains = [], refills._chain_members
    monkeypatch.setattr(refills, "_chain_members", lambda *a: found.append(a) or chains(*a))
    ops_jobs.refill_lapse_model_job(spark, sf001)
    assert len(found) == 1
