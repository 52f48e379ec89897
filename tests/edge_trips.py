"""Hand-written bronze rows that exercise every edge of the models.

Zones: 1 is in AMERICA, 2 in ASIA, 25 has no borough. Defaults: yellow,
vendor 1, rate code 1, payment type 1, dropoff zone 1, one passenger, file
year 2019, run r1.
"""

import datetime as dt

from farelane.schemas import bronze_schema

R1 = ("r1", "2025-01-01 00:00:00")
R2 = ("r2", "2025-01-02 00:00:00")

# (pickup, dropoff, zone, miles, total, tip, file month, overrides)
EDGE = [
    ("2019-01-06 10:00:59", "2019-01-06 10:01:00", 1, 1.0, 10.0, 1.0, 1, {}),
    ("2019-01-06 10:00:59", "2019-01-06 10:01:00", 1, 1.0, 10.0, 2.0, 1, {"run": R2, "passengers": 2}),
    ("2019-01-06 10:00:59", "2019-01-06 10:01:00", 1, 1.0, 10.0, None, 1, {"service": "green"}),
    ("2019-01-07 05:59:00", "2019-01-07 06:09:00", 2, -1.0, -50.0, -1.0, 1, {}),
    ("2019-01-07 21:59:00", "2019-01-07 22:09:00", 2, 2.0, -50.01, 0.0, 1, {}),
    ("2019-01-08 22:00:00", "2019-01-09 02:00:00", 999, 8.0, 40.0, 4.0, 1, {"payment": 7}),
    ("2019-03-10 01:50:30", "2019-03-10 02:10:10", 1, 5.0, 20.0, 0.0, 2, {}),
    ("2019-12-31 00:00:00", "2019-12-30 23:58:30", 25, 1.0, 5.0, 0.0, 12, {"payment": 2}),
    ("2019-12-31 00:00:01", "2019-12-31 00:10:00", 25, 1.0, 7.0, 1.0, 12, {"payment": 2}),
    ("2008-12-31 23:59:59", "2009-01-01 00:10:00", 1, 1.0, 9.0, 0.0, 1, {}),
]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def bronze_tables(spark):
    rows = {"yellow": [], "green": []}
    for pu, do, zone, miles, total, tip, month, o in EDGE:
        service = o.get("service", "yellow")
        run_id, ingest_ts = o.get("run", R1)
        data = {
            "vendorid": 1, "pickup": _ts(pu), "dropoff": _ts(do), "passenger_count": o.get("passengers", 1),
            "trip_distance": miles, "ratecodeid": 1, "store_and_fwd_flag": "N", "pulocationid": zone,
            "dolocationid": 1, "payment_type": o.get("payment", 1), "tip_amount": tip, "total_amount": total,
        }
        schema = bronze_schema(service)
        rec = []
        for f in schema.fields:
            n = f.name
            if n.endswith("pickup_datetime"):
                rec.append(data["pickup"])
            elif n.endswith("dropoff_datetime"):
                rec.append(data["dropoff"])
            elif n in data:
                rec.append(data[n])
            elif n == "run_id":
                rec.append(run_id)
            elif n == "ingest_ts":
                rec.append(ingest_ts)
            elif n == "year":
                rec.append(2019)
            elif n == "month":
                rec.append(month)
            elif n == "service_type":
                rec.append(service)
            elif n == "source_url":
                rec.append(f"s3://made-up/{service}_tripdata_2019-{month:02d}.parquet")
            else:
                rec.append(None)
        rows[service].append(tuple(rec))
    y = spark.createDataFrame(rows["yellow"], bronze_schema("yellow"))
    g = spark.createDataFrame(rows["green"], bronze_schema("green"))
    zones = spark.createDataFrame(
        [(1, "AMERICA", "Zone One", "Boro Zone"), (2, "ASIA", "Zone Two", "Boro Zone"), (25, None, "Outside", None)],
        "locationid int, borough string, zone string, service_zone string")
    return y, g, zones
