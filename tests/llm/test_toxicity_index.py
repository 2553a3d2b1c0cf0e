import random

import numpy as np
import pytest

from meterflow.llm.toxicity import BLOCK, BlockMaxIndex


@pytest.mark.parametrize("copies", [0, 3 * BLOCK])
def test_nearest_examples_equal_an_exhaustive_search(copies):
    rng = random.Random(copies)
    terms, k = 40, 7

    def vector():
        weights = {t: rng.random() for t in rng.sample(range(terms), rng.randrange(1, 9))}
        length = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / length for t, w in weights.items()}

    vectors = [vector() for _ in range(500)]
    vectors[100:100 + copies] = [vectors[100]] * copies
    index = BlockMaxIndex(vectors, terms)
    dense = np.zeros((len(vectors), terms))
    for i, v in enumerate(vectors):
        dense[i, list(v)] = list(v.values())
    for query in [vector() for _ in range(200)] + vectors[95:105]:
        cosines = dense[:, list(query)] @ np.array(list(query.values()))
        near, found = index.nearest(query, k)
        best = sorted(cosines[cosines > 0], reverse=True)[:k]
        assert np.allclose(found, best) and np.allclose(cosines[near], found) and len(set(near)) == len(near)


def test_no_examples_and_no_shared_terms():
    assert not len(BlockMaxIndex([], 3).nearest({0: 1.0}, 5)[0])
    assert not len(BlockMaxIndex([{1: 1.0}], 3).nearest({0: 1.0}, 5)[0])
