import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from quotemarket.models.logistic_tables import LogisticTable, invert_hessian
from quotemarket.models.rating import Moments

# Reproduce the fork PySpark uses to launch its JVM, which stops NumPy's BLAS threads.
FIT_AFTER_FORK_SCRIPT = """
import subprocess, sys
import numpy as np
from quotemarket.models.logistic_tables import LogisticTable
from quotemarket.models.rating import Moments

for cells in (120, 200, 215, 239, 500):
    subprocess.run([sys.executable, "-S", "-c", ""], preexec_fn=lambda: None)
    LogisticTable(0, 0, Moments(10 * cells, 0.25, 10 * np.eye(cells), np.ones(cells)), 1.0)
"""


@pytest.mark.parametrize("size", [1, 64, 65, 240, 333])
def test_hessian_times_inverse_is_identity(size):
    design_matrix = np.random.default_rng(size).normal(size=(3 * size, size))
    hessian = design_matrix.T @ design_matrix + np.eye(size)
    assert np.abs(invert_hessian(hessian) @ hessian - np.eye(size)).max() < 1e-7


def test_logistic_table_does_not_hang_after_fork():
    command = [sys.executable, "-c", FIT_AFTER_FORK_SCRIPT]
    subprocess.run(command, cwd=Path(__file__).parents[1], timeout=60, check=True)


def test_unregularized_step_is_finite_for_collinear_features_on_large_dataset():
    num_rows = 10**13
    proportions = np.array([0.1, 0.2, 0.7])
    gram_matrix = np.tile(np.diag(num_rows * proportions), (2, 2))
    table = LogisticTable(
        0, 0, Moments(num_rows, 0.25, gram_matrix, gram_matrix.diagonal() / 4), 0.0
    )
    table.absorb(
        0.56 * num_rows, num_rows * np.array([0, 0.01, -0.01, 0, 0.01, -0.01, 0])
    )
    assert np.abs(table.guess.values).max() < 10 and not table.done
