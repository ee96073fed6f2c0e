"""Written tables: round trips, partial overwrites and idempotent appends."""

from __future__ import annotations

from vitrine.plans import crawl
from vitrine.sources import image_store
from vitrine.sources.tables import read_table


def test_image_store_keeps_the_last_fetch_and_takes_a_batch_once(spark, sf001, scratch):
    files, folder = read_table(spark, sf001, "image_files"), f"{scratch}/store"
    early = files.where("fetched_at < '2019-07-01'")
    assert image_store.merge_responses(spark, files.where("fetched_at >= '2019-07-01'"), folder)
    assert image_store.merge_responses(spark, early, folder)  # arrives late
    assert not image_store.merge_responses(spark, early.union(early.limit(5)).repartition(5), folder)
    assert not image_store.merge_responses(spark, files.limit(0), folder)
    want = sorted(map(str, crawl.image_store_upsert(spark, sf001).collect()))
    assert sorted(map(str, image_store.current_files(spark, folder).collect())) == want
    assert image_store.compact_store(spark, folder, f"{scratch}/compact")
    assert sorted(map(str, image_store.current_files(spark, f"{scratch}/compact").collect())) == want
    assert spark.read.parquet(f"{scratch}/compact/responses").count() == len(want)
