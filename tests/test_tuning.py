import threading
import time

import pytest
from modelyard.models.features import MeanImputer
from modelyard.tuning.auto import auto_ml


class QuadraticFitStub:
    """Stub fit function that records its calls. The objective is minimized at x = 3."""

    def __init__(self, fails_at=None):
        self.fails_at = fails_at
        self.calls = []
        self.threads = set()

    def __call__(self, params):
        self.calls.append(params["x"])
        self.threads.add(threading.get_ident())
        time.sleep(0.02)
        if params["x"] == self.fails_at:
            raise OSError("lost the cluster")
        return MeanImputer(params), float((params["x"] - 3) ** 2)


def test_auto_ml_raises_on_missing_target_column(spark, folder):
    with pytest.raises(ValueError, match="no column 'absent'"):
        auto_ml(spark.range(3), "id", "absent", [], folder)
