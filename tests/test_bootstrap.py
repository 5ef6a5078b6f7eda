"""Bootstrap intervals against a plain resampling of whole matches, and against known strengths."""

from __future__ import annotations

import numpy as np
import pytest

from matchlake.operators.bootstrap import copies
from matchlake.plans import dashboard
from matchlake.schemas import DETAIL_TABLE_SCHEMA
from tests.test_hot_keys import _details_rows

STRENGTHS = np.linspace(-0.8, 0.8, 30)


@pytest.fixture(scope="module")
def matches():
    """Made-up matches of heroes with known strengths: (heroes, whether the first side won)."""
    rng = np.random.default_rng(4)
    found = []
    for _ in range(1500):
        heroes = rng.choice(30, 10, replace=False)
        found.append((heroes, rng.random() < 1 / (1 + np.exp(STRENGTHS[heroes[5:]].sum() - STRENGTHS[heroes[:5]].sum()))))
    return found


def test_copies_are_poisson_distributed():
    drawn = copies(np.arange(-500, 1500) * 100, 1001)
    assert drawn.shape == (2000, 1001)
    assert abs(drawn.mean() - 1) < 0.005 and abs(drawn.var() - 1) < 0.01 and abs((drawn == 0).mean() - np.exp(-1)) < 0.003
    assert abs(np.corrcoef(drawn[:, :50].T) - np.eye(50)).max() < 0.12 and abs(np.corrcoef(drawn[:50]) - np.eye(50)).max() < 0.17
    assert (copies(np.array([700]), 1001) == drawn[507]).all()


def test_intervals_equal_those_of_resampled_matches(spark, matches, tmp_path):
    rows = _details_rows([(i * 100, 1_861_900_000 + i, 1800, bool(won), [(i, s) for s in (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)])
                          for i, (_, won) in enumerate(matches)])
    for (heroes, _), (_, _, result) in zip(matches, rows):
        for hero, player in zip(heroes, result["players"]):
            player["hero_id"] = int(hero)
    (tmp_path / "tables").mkdir()
    spark.createDataFrame(rows, DETAIL_TABLE_SCHEMA).write.parquet(str(tmp_path / "tables" / "match_details.parquet"))
    got = {r.hero_id: r for r in dashboard.hero_strength_intervals(spark, str(tmp_path / "tables")).collect()}

    played, won = np.zeros((2, len(matches), 30))
    for i, (heroes, first_won) in enumerate(matches):
        played[i, heroes] = 1
        won[i, heroes[:5] if first_won else heroes[5:]] = 1
    draws = np.random.default_rng(9).multinomial(len(matches), np.full(len(matches), 1 / len(matches)), 10_000).astype(float)
    rates = (draws @ won) / (draws @ played)
    positions = 1 + (rates[:, None, :] > rates[:, :, None]).sum(2)
    whole = won.sum(0) / played.sum(0)
    assert sorted(got) == list(range(30))
    for hero, r in got.items():
        assert (r.games, r.position) == (played[:, hero].sum(), 1 + (whole > whole[hero]).sum()) and abs(r.win_rate - whole[hero]) < 1e-12
        for drawn, low, high in ((rates, r.rate_low, r.rate_high), (positions, r.position_low, r.position_high)):
            ends = np.quantile(drawn[:, hero], [0.005, 0.05, 0.95, 0.995])
            assert ends[0] <= low <= ends[1] and ends[2] <= high <= ends[3]

    # The true rates, from many more matches of the same kind: about 95% lie within their intervals.
    rng = np.random.default_rng(5)
    teams = np.argsort(rng.random((200_000, 30)), axis=1)[:, :10]
    gap = STRENGTHS[teams[:, :5]].sum(1) - STRENGTHS[teams[:, 5:]].sum(1)
    chance = 1 / (1 + np.exp(-gap))
    true = [np.concatenate([chance[(teams[:, :5] == h).any(1)], 1 - chance[(teams[:, 5:] == h).any(1)]]).mean() for h in range(30)]
    assert sum(got[h].rate_low <= true[h] <= got[h].rate_high for h in range(30)) >= 26
