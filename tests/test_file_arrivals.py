"""Monthly files that arrive, change and go missing. All trips are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.plans import codes
from farelane.sources.lookups import read_code_list
from tests.edge_trips import bronze_tables

CLOCK = dt.datetime(2026, 1, 5, 10)


def write_file(folder, service, month, totals):
    """One monthly file with a trip for each of ``totals``."""
    prefix = "tpep" if service == "yellow" else "lpep"
    start = [dt.datetime(2019, month, 1, 8, i % 60) for i in range(len(totals))]
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{service}_tripdata_2019-{month:02d}.parquet"
    pq.write_table(pa.table({"VendorID": [1] * len(totals), f"{prefix}_pickup_datetime": pa.array(start, pa.timestamp("us")), "total_amount": pa.array(totals, pa.float64())}), path)
    return path


@pytest.fixture
def arrivals(tmp_path):
    folder = f"{tmp_path}/files"
    write_file(folder, "yellow", 1, [1.0, 1.0])
    write_file(folder, "yellow", 2, [])
    write_file(folder, "green", 3, [3.0])
    open(f"{folder}/green_tripdata_2019-04.parquet", "w").close()
    pq.write_table(pa.table({"VendorID": [1]}), f"{folder}/yellow_tripdata_2014-01.parquet")  # not expected
    with open(f"{tmp_path}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,AMERICA,Zone One,N/A\n")
    return folder, [f"{tmp_path}/zones.csv"], f"{tmp_path}/warehouse"


def statuses(rows):
    return {(r["service_type"], r["month"]): (r["has_parquet"], r["load_status"], r["row_count"], r["notes"]) for r in rows.collect()}


def test_changed_code_lists_relabel_and_add_codes(spark, tmp_path):
    y, g, z = bronze_tables(spark)
    with open(f"{tmp_path}/payments.csv", "w") as f:
        f.write('payment_type,description\n1,"Card, any"\n7,Voucher\nx,unreadable\n')
    assert read_code_list(spark, f"{tmp_path}/payments.csv", "payment_type") == [(1, "Card, any"), (7, "Voucher")]
    refresh = lambda payments, folder: {(r["code_kind"], r["code"]): (r["description"], r["trips"]) for r in codes.refresh_code_lists(
        spark, y, g, z, f"{tmp_path}/{payments}", f"{tmp_path}/missing.csv", f"{tmp_path}/{folder}").collect()}
    plain, changed = refresh("missing.csv", "plain"), refresh("payments.csv", "changed")
    assert plain["payment_type", 1] == ("Credit Card", 5) and changed["payment_type", 1] == ("Card, any", 5)
    assert changed["payment_type", 7] == ("Voucher", 1) and ("payment_type", 7) not in plain
    assert {k: v for k, v in changed.items() if k not in {("payment_type", 1), ("payment_type", 7)}} == {k: v for k, v in plain.items() if k != ("payment_type", 1)}
    assert plain["ratecode_id", 99] == ("Other/Unspecified", 0) and len(plain) == 16
