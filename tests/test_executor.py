"""What tasks receive works in Python processes that can't import the module it comes from."""

from __future__ import annotations

from dataclasses import dataclass

from feedline.sources.executor import SharedValue, ship_by_value

ship_by_value(__name__)


@dataclass
class Scale:
    factor: int

    def apply(self, values):
        return values * self.factor


def test_shared_values_bring_the_code_of_their_class(spark):
    scales = [SharedValue(spark, Scale(n)) for n in (3, 5)]

    def run(batches):
        for batch in batches:
            yield batch.assign(id=scales[0].value.apply(batch["id"]) + scales[1].value.apply(batch["id"]))

    got = spark.range(0, 40, 1, 4).mapInPandas(run, "id long").collect()
    assert sorted(r.id for r in got) == [8 * n for n in range(40)]
