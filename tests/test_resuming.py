"""Resuming on the same store with input split at a minute boundary matches a single run."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketvane.plans import live, live_sql
from tests.compare import assert_same_rows, run_sql

PLANS = [
    "live_regime",
    "live_regime_resume",
    "responses_to_regime",
    "stream_minute_close",
    "stream_idle_close",
    "stream_features",
    "stream_regime_alerts",
    "stream_basket_curves",
    "stream_drop_redeliveries",
    "stream_feed_sessions",
]
ARRIVAL_COLUMNS = {
    "quote_history": "arrived_at",
    "quote_messages": "arrived_at",
    "provider_responses": "fetched_at",
}


def write_split_data_dirs(
    source_dir: str, output_dir: Path, split_tables: set[str]
) -> list[str]:
    """Split ``split_tables`` by arrival minute into two directories; copy other tables to both."""
    split_dirs = [output_dir / "first", output_dir / "second"]
    for file in Path(source_dir).glob("*.parquet"):
        parts = [pq.read_table(file)] * 2
        if file.stem in split_tables:
            minutes = pc.floor_temporal(
                parts[0][ARRIVAL_COLUMNS[file.stem]], unit="minute"
            )
            is_early = pc.less(minutes, minutes.sort()[len(minutes) // 2])
            parts = [parts[0].filter(is_early), parts[0].filter(pc.invert(is_early))]
        for split_dir, part in zip(split_dirs, parts, strict=True):
            split_dir.mkdir(exist_ok=True)
            pq.write_table(part, split_dir / file.name)
    return list(map(str, split_dirs))


@pytest.fixture(scope="module")
def resumed(spark, data_dirs, tmp_path_factory):
    def run(plan: str, work_dir: Path):
        split_tables = (
            {"quote_messages"} if plan == "live_regime_resume" else set(ARRIVAL_COLUMNS)
        )
        first_dir, second_dir = write_split_data_dirs(
            data_dirs["sample"], work_dir, split_tables
        )
        getattr(live, plan)(spark, first_dir, store_dir=f"{work_dir}/store")
        return getattr(live, plan)(
            spark, second_dir, store_dir=f"{work_dir}/store"
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            plan: pool.submit(run, plan, tmp_path_factory.mktemp(plan))
            for plan in PLANS
        }


@pytest.mark.parametrize("plan", PLANS)
def test_resumed_run_has_no_missing_or_duplicate_rows(resumed, data_dirs, plan):
    expected = run_sql(data_dirs["sample"], getattr(live_sql, plan.upper()))
    assert_same_rows(resumed[plan].result(), expected)
