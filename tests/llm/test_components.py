"""Connected components: right ids, and little data dealt out again."""

from __future__ import annotations

import random

import pytest

from feedline.llm.components import connected_components


def _smallest(links: list[tuple[int, int]]) -> dict[int, int]:
    found = {i: i for link in links for i in link}
    for _ in found:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(5)
    path = list(range(1000, 1040))
    rng.shuffle(path)
    links = list(zip(path, path[1:], strict=False))
    links += [(2000, i) for i in range(1900, 1930)] + [(2100, i) for i in range(2101, 2130)]
    links += [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    links += links[:20] + [(b, a) for a, b in links[20:40]]
    linked = [x for x in links if x[0] != x[1]]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component_id for r in got} == _smallest(linked)
    assert connected_components(spark.createDataFrame([(7, 7)], "a long, b long")).count() == 0


@pytest.fixture
def whole_shuffles(spark):
    """Joins and groupings that deal rows to every shuffle partition, as those of large tables do."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    for k, v in before.items():
        spark.conf.set(k, v)


def test_links_that_already_lead_to_the_smallest_id_are_not_followed_again(spark, whole_shuffles):
    links = spark.createDataFrame([(10 * i + k, 10 * i) for i in range(40) for k in range(1, 9)], "a long, b long")
    spark.sparkContext.setJobGroup("components", "components")
    try:
        found = connected_components(links)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks <= 6 * whole_shuffles
    assert found.count() == 360
