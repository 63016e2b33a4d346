import random
import statistics

import pytest
from zonepulse.plans import series as queries
from zonepulse.spec import FeatureSpec


def test_feature_spec_rejects_zero_lag():
    with pytest.raises(ValueError):
        FeatureSpec(lags=(0, 1))
