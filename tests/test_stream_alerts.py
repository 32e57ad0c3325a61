import datetime as dt

import pytest

from shelfwise.contracts import INVENTORY
from shelfwise.session import read_if_written


def snapshots(spark, rows):
    """Extracted stock lines of one pair, made up for the test: (day, quantity on hand)."""
    columns = INVENTORY.column_names
    values = [{"snapshot_date": day, "store_id": "STORE0001", "product_id": "PROD000001", "quantity_on_hand": on_hand,
               "quantity_reserved": "0", "reorder_point": "25", "updated_at": f"{day} 01:00:00"} for day, on_hand in rows]
    data = [("inventory_feed", f"inventory_{v['snapshot_date']}_s000.csv", 2, dt.date.fromisoformat(v["snapshot_date"]),
             *(v[c] for c in columns)) for v in values]
    schema = "feed string, source_file string, line_number bigint, delivery_date date, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(data, schema)


def test_only_a_table_that_was_never_written_reads_as_absent(spark, workdir):
    assert read_if_written(spark, f"{workdir}/none") is None
    with pytest.raises(Exception, match="nosuchstore"):
        read_if_written(spark, "nosuchstore:///table")
