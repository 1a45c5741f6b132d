import datetime
import tempfile

from strata.operators.relational import latest_per_key
from strata.streaming.latest import TRANSACTION_SCHEMA, latest_table, run_latest_stream

D = datetime.date


def _write(spark, folder, name, rows):
    """One Parquet file per arriving batch, placed directly in the watched folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({"id": pa.array(cols[0], pa.int64()), "parcelid": pa.array(cols[1], pa.int64()),
                      "logerror": pa.array(cols[2], pa.float64()), "transactiondate": pa.array(cols[3], pa.date32())})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_stream_keeps_latest_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{base}/source"
    batches = [
        [(1, 10, 0.1, D(2017, 3, 1)), (2, 11, 0.2, D(2017, 4, 1)), (2, 11, 0.2, D(2017, 4, 1))],
        [(3, 10, 0.3, D(2017, 2, 1)), (4, 12, 0.4, None), (5, 11, 0.5, D(2017, 6, 1))],
        [(6, 10, 0.6, D(2017, 1, 5)), (7, 12, 0.7, D(2017, 12, 1)), (8, 13, 0.8, D(2017, 5, 5))],
    ]
    everything = []
    for i, rows in enumerate(batches[:2]):
        _write(spark, source, f"part{i}", rows)
        everything += rows
    run_latest_stream(spark, source, f"{base}/target", f"{base}/checkpoint", max_files_per_trigger=1)
    first = {r.parcelid: r.id for r in latest_table(spark, f"{base}/target").collect()}
    assert first == {10: 1, 11: 5, 12: 4}
    # A late file: its rows lose to stored ones, except for a new parcel.
    _write(spark, source, "part2", batches[2])
    everything += batches[2]
    run_latest_stream(spark, source, f"{base}/target", f"{base}/checkpoint", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in latest_table(spark, f"{base}/target").collect())
    want = sorted(tuple(r) for r in latest_per_key(spark.createDataFrame(everything, TRANSACTION_SCHEMA),
                                                   ["parcelid"], "transactiondate").collect())
    assert got == want
    # Running again with nothing new changes nothing.
    run_latest_stream(spark, source, f"{base}/target", f"{base}/checkpoint")
    assert sorted(tuple(r) for r in latest_table(spark, f"{base}/target").collect()) == want


def test_stream_reads_a_table_file_or_folder(spark, sf0001):
    import pathlib

    from strata.plans.streams import stream_latest_transactions
    from strata.sources.tables import read_table

    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    sales = read_table(spark, sf0001, "predictions_2017")
    sales.repartition(3).write.parquet(f"{base}/predictions_2017.parquet")
    assert len(list(pathlib.Path(base).glob("*/*.parquet"))) == 3
    parcels = sales.select("parcelid").distinct().count()
    # A table whose name begins the same way is another table.
    sales.selectExpr("id", "-parcelid as parcelid", "logerror", "transactiondate").write.parquet(
        f"{base}/predictions_2017_old.parquet")
    assert stream_latest_transactions(spark, base).count() == parcels
    assert stream_latest_transactions(spark, sf0001).count() == parcels
