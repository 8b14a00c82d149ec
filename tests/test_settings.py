import pytest

from wallwalk.settings import Collector, Detector, Mission, PidControl


@pytest.mark.parametrize(
    ("settings", "values", "complaint"),
    [
        (Mission, {"doors_per_leg": 0}, "at least one door"),
        (Mission, {"quiet_s": 0}, "positive quiet time"),
        (Detector, {"cooldown_s": -1}, "must not be negative"),
        (Collector, {"front_every_s": 0}, "must be positive"),
        (Collector, {"tick_s": 1e-9}, "must be positive"),
        (PidControl, {"step_s": 0}, "must be positive"),
    ],
)
def test_invalid_config_raises_value_error(settings, values, complaint):
    with pytest.raises(ValueError, match=complaint):
        settings(**values)
