from shelfwise.contracts import ORDERS, STORES
from shelfwise.operators.loading import LoadRun
from shelfwise.plans.ingest import Ingestion, StopRequested
from shelfwise.sources.feeds import feed_lines
from shelfwise.session import new_workspace

LOG_COLUMNS = ["source_file", "target_table", "status", "rows_read", "rows_loaded", "rows_rejected"]


FEEDS = (STORES, ORDERS)


def table_counts(ing):
    counts = {c.target_table: ing.read_raw(c).count() for c in FEEDS}
    counts["QUARANTINE"] = ing.read_quarantine().count()
    counts["RUN_LOG"] = ing.read_run_log().count()
    return counts


def test_rerun_after_stops_equals_one_clean_run(spark, data_root):
    data = f"{data_root}/sf0.001"
    clean = Ingestion(spark, new_workspace(spark, "clean"), LoadRun("clean"))
    clean.ingest_all(data, FEEDS)
    restarted = Ingestion(spark, new_workspace(spark, "restart"), LoadRun("restart"))
    for stop in ("raw", "quarantine", None):
        for contract in FEEDS:
            try:
                restarted.ingest_feed(feed_lines(spark, data, contract), contract, stop_after=stop)
            except StopRequested:
                pass
    assert table_counts(restarted) == table_counts(clean)
    # rows_read = rows_loaded + rows_rejected, except for files failed by their types
    log = clean.read_run_log().collect()
    for r in log:
        if r.status != "FAILED":
            assert r.rows_read == r.rows_loaded + r.rows_rejected
        assert r.started_at <= r.finished_at
