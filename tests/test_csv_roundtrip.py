from shelfwise.contracts import STORES
from shelfwise.functions.expressions import MISSING_TOKENS
from shelfwise.plans.ingest import Ingestion
from shelfwise.sources.csv_files import read_feed_csv, write_feed_csv


def test_values_survive_the_csv_round_trip(spark, workdir):
    odd = ["007", "  padded  ", "tab\there", 'say "hi"', "a,b", "Ünïcødé ✓", "line", "NA", "", None]
    rows = []
    for i, v in enumerate(odd):
        rows.append((f"STORE{i:04d}", v, "PHYSICAL", v, "City", "ST", "USA", "2020-01-01",
                     "2025-08-31 00:00:00", "stores_2025-09-01_s000.csv", i + 2))
    rows.append(rows[0])  # a repeated delivery of the first line
    rows.append(("STORE9999", "x", "ONLINE", "W", "c", "s", "USA", "2020-01-01", None,
                 "stores_2026-03-01_s000.csv", 2))
    schema = ", ".join(f"`{c}` string" for c in STORES.column_names) + ", source_file string, line_number bigint"
    df = spark.createDataFrame(rows, schema)
    path = write_feed_csv(df, STORES, workdir)
    back = {(r.source_file, r.line_number): r for r in read_feed_csv(spark, path, STORES).collect()}
    assert len(back) == len(odd) + 1
    for i, v in enumerate(odd):
        got = back[("stores_2025-09-01_s000.csv", i + 2)]
        assert got.store_id == f"STORE{i:04d}"
        if v is None or v in MISSING_TOKENS:
            assert got.store_name in (None, "") or got.store_name in MISSING_TOKENS
        else:
            assert got.store_name == v and got.region == v


def land(spark, folder, files):
    for name, text in files.items():
        lines = spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1)
        lines.write.text(f"{folder}/source_file={name}")


# Made-up files, each with its own fault, and the run log's status and counts for it.
FAULTY = {
    "stores_2025-09-01_s000.csv": ("region,store_name,store_id\nWest,One,S1\nEast,Two,S2\n", "SUCCESS", 2, 2, 0),
    "stores_2025-09-02_s000.csv": ("store_name,region\nThree,West\nFour,East\n", "FAILED", 2, 0, 2),
    "stores_2025-09-03_s000.csv": ("store_id,store_name\nS5,Five\nS6,Six,x\n", "FAILED", 0, 0, 0),
    "stores_2025-09-04_s000.csv": ("store_id,store_name,region\nS7,Seven,West\nS8\n", "PARTIAL", 2, 1, 1),
    "stores_2025-09-05_s000.csv": ("store_id,store_name\n", "SUCCESS", 0, 0, 0),
}


def assert_faults_are_isolated(ingestion, also=()):
    log = {(r.source_file, r.status, r.rows_read, r.rows_loaded, r.rows_rejected) for r in ingestion.read_run_log().collect()}
    assert log == {(name, *outcome) for name, (_, *outcome) in FAULTY.items()} | set(also)
    assert {(r.store_id, r.store_name, r.region) for r in ingestion.read_raw(STORES).collect()} == {
        ("S1", "One", "West"), ("S2", "Two", "East"), ("S7", "Seven", "West")}
    assert [r.source_file for r in ingestion.read_quarantine().collect()] == ["stores_2025-09-04_s000.csv"]


def test_a_faulty_file_fails_alone(spark, workdir):
    land(spark, f"{workdir}/landing/stores", {name: text for name, (text, *_) in FAULTY.items()})
    absent = "stores_2025-09-06_s000.csv"
    expected = spark.createDataFrame([(name,) for name in [*FAULTY, absent]], "source_file string")
    ingestion = Ingestion(spark, f"{workdir}/tables")
    ingestion.ingest_folder(f"{workdir}/landing", {"stores": expected}, (STORES,))
    assert_faults_are_isolated(ingestion, [(absent, "FAILED", 0, 0, 0)])


def test_a_folder_that_is_absent_fails_all_expected_files(spark, workdir):
    ingestion = Ingestion(spark, f"{workdir}/tables")
    expected = spark.createDataFrame([("stores_2025-09-06_s000.csv",)], "source_file string")
    ingestion.ingest_folder(f"{workdir}/landing", {"stores": expected}, (STORES,))
    assert [(r.status, r.rows_read) for r in ingestion.read_run_log().collect()] == [("FAILED", 0)]


def test_columns_are_found_by_name_in_each_file(spark, workdir):
    # Three made-up files: one in the usual order, one reordered with an unknown column, one lacking a column.
    files = {"stores_2025-09-01_s000.csv": "store_id,store_name,region\nS1,One,West\n",
             "stores_2025-09-02_s000.csv": "region,extra,store_name,store_id\nEast,?,Two,S2\nNorth,?,Three,S3\n",
             "stores_2025-09-03_s000.csv": "store_name,store_id\nFour,S4\n"}
    land(spark, f"{workdir}/store_feed", files)
    rows = read_feed_csv(spark, f"{workdir}/store_feed", STORES).collect()
    assert {(r.store_id, r.store_name, r.region, r.source_file[:17], r.line_number) for r in rows} == {
        ("S1", "One", "West", "stores_2025-09-01", 2), ("S2", "Two", "East", "stores_2025-09-02", 2),
        ("S3", "Three", "North", "stores_2025-09-02", 3), ("S4", "Four", None, "stores_2025-09-03", 2)}


def test_a_file_with_many_more_columns_than_the_contract(spark, workdir):
    from shelfwise.contracts import STORES
    from shelfwise.sources.csv_files import file_checks, read_named_lines
    more, names = [f"extra_{k}" for k in range(40)], list(STORES.column_names)
    wide, narrow = "stores_2026-01-05_s000.csv", "stores_2026-01-06_s000.csv"
    # Made up: the contract's columns stand behind forty others, and one line of the other file has a far value too many.
    lines = [(wide, ",".join(more + names)), (wide, ",".join(["x"] * 40 + names)), (narrow, ",".join(names)), (narrow, ",".join(names + [""] * 50 + ["y"]))]
    df = spark.createDataFrame(lines, "source_file string, value string").coalesce(1)
    df.write.partitionBy("source_file").text(f"{workdir}/stores")
    rows = read_named_lines(spark, f"{workdir}/stores", STORES)
    (line,) = rows.filter(f"source_file = '{wide}' and line_number = 2").collect()
    assert [line[c] for c in names] == names and line.lacking is None
    assert {r.source_file: r.surplus for r in file_checks(rows).collect()} == {wide: False, narrow: True}


def test_files_are_dealt_out_once(spark, tmp_path, monkeypatch):
    """Made-up lines, one there twice: dropping the copy takes no shuffle besides the one that brings a file together."""
    from shelfwise.contracts import STORES
    from shelfwise.sources.csv_files import write_feed_csv
    row = ("S1", "Corner shop", "stores_2026-01-05_s000.csv", 2)
    lines = spark.createDataFrame([row, row], "store_id string, store_name string, source_file string, line_number bigint")
    written, write = [], type(lines).write.fget
    monkeypatch.setattr(type(lines), "write", property(lambda df: written.append(df) or write(df)))
    path = write_feed_csv(lines, STORES, str(tmp_path))
    assert spark.read.option("header", True).csv(path).count() == 1
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
