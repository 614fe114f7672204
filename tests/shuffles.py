"""Helpers to measure shuffle volume and generate dense traffic with many random co-occurrences."""

import random
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tests.made_up import DAY, MONDAY_EPOCH_SECONDS


def count_shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Build and evaluate a DataFrame, and return the total shuffle write records across all stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        build_df().write.format("noop").mode("append").save()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def make_traffic_burst_tables(
    num_plates: int, window_seconds: int
) -> dict[str, list[dict]]:
    """Generate bursts in which every plate passes six checkpoints over two days. Every tenth plate is watchlisted."""
    rng = random.Random(5)
    cars = [f"{'AÄ峦😀'[i % 4]}{i}" for i in range(num_plates)]
    events = [
        (
            car,
            card,
            MONDAY_EPOCH_SECONDS + card % 2 * DAY + rng.randrange(window_seconds),
        )
        for car in cars
        for card in range(6)
    ]
    passages = [
        made_up.make_passage(passage_id, *event)
        for passage_id, event in enumerate(events)
    ]
    return {"passages": passages, "watchlist": [{"car": car} for car in cars[::10]]}
