import pyarrow.parquet as pq

from larder.plans import monitoring
from tests.helpers import collect_rows


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    raw_events = pq.read_table(f"{data_dir}/scan_events.parquet").to_pandas()
    events = raw_events.drop_duplicates("event_id")
    groups = events.groupby([events.scanned_at.dt.date, "status"]).latency_ms
    rows = collect_rows(monitoring.latency_percentiles(spark, data_dir))
    assert len(rows) == groups.ngroups
    for row in rows:
        latencies = groups.get_group((row["scan_date"], row["status"]))
        expected = len(latencies), latencies.max(), (latencies >= 5000).sum()
        assert (row["requests"], row["max_ms"], row["over_timeout"]) == expected
        for name, quantile in monitoring.QUANTILES.items():
            assert (latencies < row[name]).mean() <= quantile + 0.001
            assert (latencies <= row[name]).mean() >= quantile - 0.001
