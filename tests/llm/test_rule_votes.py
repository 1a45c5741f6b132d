from collections import Counter

import numpy as np
import pytest

from strata.llm.quality import RuleModel, estimate


@pytest.mark.parametrize("good", [0.8, 0.3])
def test_estimation_finds_the_rates_that_votes_were_drawn_from(good):
    draw = np.random.default_rng(2)
    on_good, on_bad = np.array([0.02, 0.05, 0.03, 0.04, 0.9]), np.array([0.4, 0.5, 0.3, 0.6, 0.2])
    kind = draw.random(50_000) < good
    votes = draw.random((50_000, 5)) < np.where(kind[:, None], on_good, on_bad)
    model = estimate(list(Counter(map(tuple, votes.tolist())).items()), RuleModel(0.7, [0.1] * 4 + [0.8], [0.3] * 5))
    assert model.good == pytest.approx(good, abs=0.03)
    assert model.on_good == pytest.approx(on_good.tolist(), abs=0.03)
    assert model.on_bad == pytest.approx(on_bad.tolist(), abs=0.05)
    first, factors = model.odds()
    odds = first * np.where(votes, [f[0] for f in factors], [f[1] for f in factors]).prod(axis=1)
    assert np.mean((odds >= 1) == kind) > 0.9


def test_no_texts_leave_the_first_guess():
    start = RuleModel(0.7, [0.1], [0.3])
    assert estimate([], start) is start
