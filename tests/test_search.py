import numpy as np
import pytest

from corespan.functions import search
from corespan.functions.search import CenterTree, nearest_rows, sq_to
from tests import brute


@pytest.mark.parametrize("points, centers, dims", [(5000, 300, 2), (700, 90, 5), (3, 40, 1), (900, 1, 3)])
def test_nearest_rows_equal_a_full_search(points, centers, dims):
    rng = np.random.default_rng(points)
    # Rounding makes repeated rows and equal distances common.
    p, c = np.round(rng.normal(size=(points, dims)), 1), np.round(rng.normal(size=(centers, dims)), 1)
    found, sq = nearest_rows(p, c)
    every = brute.sq(p, c)
    assert (found == every.argmin(axis=1)).all()
    assert (sq == every.min(axis=1)).all()


def test_nearest_rows_of_equal_points_and_of_none():
    same = np.ones((500, 2))
    found, sq = nearest_rows(same, np.repeat([[0.0, 0.0], [1.0, 1.0]], 20, axis=0))
    assert set(found) == {20} and set(sq) == {0.0}
    assert len(nearest_rows(np.empty((0, 2)), same)[0]) == 0


@pytest.mark.parametrize("centers, dims", [(1, 2), (7, 1), (300, 2), (300, 3)])
def test_a_tree_finds_the_nearest_of_all_centers(centers, dims):
    random = np.random.default_rng(centers)
    c, p = np.round(random.normal(size=(centers, dims)), 1), np.round(3 * random.normal(size=(5_000, dims)), 1)
    sq = sq_to(p[:, None, :], c[None])
    found, best = CenterTree(c).nearest(p)
    assert (found == sq.argmin(axis=1)).all() and (best == sq.min(axis=1)).all()


def test_work_per_point_hardly_grows_with_the_centers(monkeypatch):
    random = np.random.default_rng(5)
    points, compared = random.normal(size=(1_000, 2)), []
    monkeypatch.setattr(search, "sq_to", lambda p, c: compared.append(c[..., 0].size) or sq_to(p, c))
    for n in (1_000, 64_000):
        compared.append(0)
        CenterTree(random.normal(size=(n, 2))).nearest(points)
        assert sum(compared) < 40 * len(points)
        compared.clear()
