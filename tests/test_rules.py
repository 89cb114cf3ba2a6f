"""Rule settings: durations in both forms, validity and defaults."""

from decimal import Decimal

import pytest

from tallyguard.plans.sweep import parse_rule_settings
from tallyguard.rules import Rules, parse_duration_ms
from tallyguard.schemas import DETECTION_RULES

WINDOWS = {
    "PT1M": 60_000,
    "P1D": 86_400_000,
    "PT0.5S": 500,
    " pt2m ": 120_000,
    "90s": 90_000,
    "500MS": 500,
    "2h": 7_200_000,
    "P1DT1H": 90_000_000,
    "PT0S": 0,
    "-PT1M": -60_000,
    "one minute": None,
    "PT": None,
    "P1DT": None,
    "": None,
    "PT0.0005S": None,
    "1500us": None,
}


def test_parse_rule_settings(spark):
    rows = [(i, "r", w, 5, None if i % 2 else Decimal("10")) for i, w in enumerate(WINDOWS)]
    rows.append((99, "zero velocity", "PT1M", 0, None))
    out = {r.rule_id: r for r in parse_rule_settings(spark.createDataFrame(rows, DETECTION_RULES)).collect()}
    for i, (text, ms) in enumerate(WINDOWS.items()):
        assert out[i].window_ms == ms, text
        assert out[i].valid == (ms is not None and ms > 0), text
        assert out[i].amount_threshold == (Decimal("1000") if i % 2 else Decimal("10"))
    assert out[99].valid is False and out[99].window_ms == 60_000


@pytest.mark.parametrize("text,ms", [(k, v) for k, v in WINDOWS.items() if v is not None])
def test_python_duration_parse_agrees(text, ms):
    assert parse_duration_ms(text) == ms


def test_rules_reject_bad_settings():
    with pytest.raises(ValueError):
        Rules.of(window="PT0S")
    with pytest.raises(ValueError):
        Rules.of(velocity=0)
    assert Rules.of(window="90s", amount="750.5").amount_threshold == Decimal("750.5")
