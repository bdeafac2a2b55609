"""Test that streaming jobs handle out-of-order data, restarts and replayed micro-batches."""

from pathlib import Path

import pytest

from syllabase.jobs import jobs
from syllabase.sources.warehouse import Warehouse
from syllabase.streaming import loads, monitors
from syllabase.streaming.catch_up import catch_up
from tests.rough_input import generate_dirty_tables
from tests.support import (
    to_multiset,
    get_executed_plan,
    get_expected_rows,
    write_landing_tables,
)

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]


@pytest.fixture(scope="module")
def stop_after_second_batch():
    """Fail each stream once, after its second micro-batch is written but before it is committed."""
    failed_streams = set()

    def catch_up_with_failure(store: Warehouse, name, stream, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            assert "AdaptiveSparkPlan" in get_executed_plan(batch_df.distinct())
            process_batch(batch_df, batch_id)
            if batch_id == 1 and name not in failed_streams:
                failed_streams.add(name)
                raise InterruptedError("stopped for the test")

        catch_up(store, name, stream, process_batch_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        for module in (loads, monitors):
            patch.setattr(module, "catch_up", catch_up_with_failure)
        yield


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_data_and_batch_replay(
    spark, tmp_path_factory, concurrently, name
):
    base_dir = tmp_path_factory.getbasetemp()

    @concurrently
    def check(name):
        source = str(base_dir / name / "landing")
        warehouse = str(base_dir / name / "warehouse")
        tables = generate_dirty_tables(seed=2)

        def write_input_slice(offset):
            write_landing_tables(
                source, **{feed: rows[offset::3] for feed, rows in tables.items()}
            )

        def run_job():
            return to_multiset(
                jobs()[name](spark, source, warehouse, files_per_batch=1)
            )

        write_input_slice(0)
        assert run_job() == get_expected_rows(name, source)
        write_input_slice(1)
        write_input_slice(2)
        with pytest.raises(Exception, match="stopped for the test"):
            run_job()
        assert run_job() == get_expected_rows(name, source)

        files_before = sorted(Path(warehouse).rglob("*.parquet"))
        assert run_job() == get_expected_rows(name, source)
        assert sorted(Path(warehouse).rglob("*.parquet")) == files_before
