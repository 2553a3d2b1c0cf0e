import random

import pytest

from meterflow.llm.source_mix import MOST_REPEATS, WEIGHTS, source_targets


def shared_by_hand(sizes):
    """Targets by sharing the words again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        share = left / sum(weight[s] for s in free)
        above = {s for s in free if share * weight[s] > MOST_REPEATS * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in free}
        for s in above:
            target[s] = float(MOST_REPEATS * sizes[s])
            left -= target[s]
        free -= above
    return target


CASES = [{"a": 100, "b": 200, "c": 300}, {"a": 0, "b": 0}, {"a": 0, "b": 7, None: 0}, {"a": 10, "b": 20, "c": 30, "d": 1000},
         {None: 5}, {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}]


@pytest.mark.parametrize("seed", range(10))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = CASES[seed] if seed < len(CASES) else {f"s{i}": rng.choice([0, 1, 10, 20, 30, 60, 500]) for i in range(rng.randrange(1, 12))}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_by_hand(sizes))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))
