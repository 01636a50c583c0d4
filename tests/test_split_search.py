"""Tests for the cost of building histograms and finding the best splits for one tree level."""

import numpy as np
import pytest

from modelyard.models.binned import Frontier, SplitConfig, Tree

ROWS = 300
RULE = SplitConfig(depth=3, min_leaf=5, width=6, tried=4, bins=32, seed=3)
ROOT_FRONTIER = Frontier(RULE, Tree.seedling(), np.arange(1))


@pytest.fixture(params=[2, 3], ids=["plain", "weighted"])
def rows(request):
    rng = np.random.default_rng(0)
    bin_ids = rng.choice(np.array([2, 9, 30], np.uint8), (RULE.width, ROWS))
    weights = rng.integers(1, request.param, ROWS).astype(float)
    return (
        bin_ids,
        [weights * rng.normal(size=ROWS), weights, np.ones(ROWS)][: request.param],
    )


def test_targets_and_weights_are_summed_in_single_pass(rows, monkeypatch):
    (bin_ids, stats), bincount, bincount_calls = rows, np.bincount, []
    candidate_features = bin_ids[RULE.features(np.arange(1))[0]]
    expected = [
        [[bincount(feature, stat, RULE.bins) for feature in candidate_features]]
        for stat in stats
    ]
    monkeypatch.setattr(
        np, "bincount", lambda *args: bincount_calls.append(1) or bincount(*args)
    )
    np.testing.assert_array_equal(ROOT_FRONTIER.tally(bin_ids, stats), expected)
    assert len(bincount_calls) == RULE.tried * (len(stats) - 2)


def test_only_splits_after_non_empty_bins_are_evaluated(rows, monkeypatch):
    (bin_ids, stats), square, evaluated_sizes = rows, np.square, []

    def score_split(split):
        left_mask = bin_ids[split[0]] <= split[1]
        return sum(
            stats[0][mask].sum() ** 2 / stats[1][mask].sum()
            for mask in (left_mask, ~left_mask)
        )

    expected = max(
        (
            (feature, cut)
            for feature in RULE.features(np.arange(1))[0]
            for cut in range(2, 30)
        ),
        key=score_split,
    )
    monkeypatch.setattr(
        np,
        "square",
        lambda values: evaluated_sizes.append(values.size) or square(values),
    )
    best = ROOT_FRONTIER.best(ROOT_FRONTIER.tally(bin_ids, stats))
    assert (*best.feature, *best.cut) == expected
    assert (
        best.sides[0, :, 2].tolist()
        == np.bincount(bin_ids[expected[0]] > expected[1]).tolist()
    )
    assert max(evaluated_sizes) == RULE.tried * 3
