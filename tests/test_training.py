"""Tests for gradients, the optimizer update rule, the schedule and training runs."""

from dataclasses import replace

import numpy as np
import pytest
from riskweave.network.model import RiskModel
from tests.support.brute_force import pairwise_auc


def test_initial_weights_are_bounded_by_inverse_sqrt_of_fan_in():
    tensors = RiskModel.random(16).tensors
    assert np.abs(tensors["conv1.neigh"]).max() == pytest.approx(1 / 4, rel=0.01)
    assert np.abs(tensors["conv2.self"]).max() == pytest.approx(128**-0.5, rel=0.01)
    assert (tensors["bn1.gamma"] == 1).all() and (tensors["bn2.mean"] == 0).all()
