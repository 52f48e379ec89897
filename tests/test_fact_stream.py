"""The streamed fact and its change log. All trips are made up for the tests."""

from farelane.plans import gold
from farelane.schemas import bronze_schema
from farelane.streaming import fact_stream
from tests.edge_trips import bronze_tables


def test_streamed_fact_equals_rebuild_through_compaction_and_replay(spark, tmp_path):
    y, g, zones = bronze_tables(spark)
    source, changes = f"{tmp_path}/bronze", f"{tmp_path}/changes"
    parts = [y.where("run_id = 'r2'"), y.where("run_id = 'r1' and month = 1"), y.where("month = 2"), y.where("month = 12"), y.where("run_id = 'r1' and month = 1")]
    expected = gold.fct_trips(y, g, zones)
    for i, part in enumerate(parts):  # the best copy of a trip comes first, and one file comes twice
        part.coalesce(1).write.parquet(f"{source}/yellow/part{i}")
        if not i:
            g.coalesce(1).write.parquet(f"{source}/green/part0")
        streams = [spark.readStream.schema(bronze_schema(s)).option("recursiveFileLookup", "true").parquet(f"{source}/{s}") for s in ("yellow", "green")]
        fact_stream.start_fact_stream(*streams, zones, changes, f"{tmp_path}/checkpoint", compact_every=2).awaitTermination()
    assert {r["through"] for r in spark.read.parquet(f"{changes}/compacted").select("through").distinct().collect()} == {1, 3}
    fact = fact_stream.fact_from_changes(spark, changes)
    assert fact.exceptAll(expected).count() == expected.exceptAll(fact).count() == 0
    fact_stream.compact(spark, changes, 3)  # a compaction that is run again
    again = fact_stream.fact_from_changes(spark, changes)
    assert again.exceptAll(expected).count() == expected.exceptAll(again).count() == 0
    # Once compacted, older batches are not read.
    assert not [f for f in fact_stream.changed_rows(spark, changes).where("true")._jdf.queryExecution().executedPlan().toString().split("\n") if "batch=0" in f]


def test_compactions_wait_for_the_log_to_double():
    assert [n for n in range(1, 200) if fact_stream.compaction_due(n, 20)] == [20, 40, 80, 160]
