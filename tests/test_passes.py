"""Test task allocation for training passes."""

import numpy as np
import pytest

from creditloom.learning import passes


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([3_600_000], [12]),
        ([21_000_000], [24]),
        ([290_000] * 5, [2] * 5),
        ([2_900_000] * 5, [4] * 5),
        ([3_000_000, 6_000_000, 3_000_000, 6_000_000], [4, 8, 4, 8]),
        ([0, 16_000, 40_000], [1, 1, 3]),
    ],
)
def test_allocates_full_task_waves_in_proportion_to_workload(sizes, expected):
    assert passes._allocate_tasks(sizes, [1] * len(sizes), cores=12) == expected
