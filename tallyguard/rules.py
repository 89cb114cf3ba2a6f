"""Detection settings: window size, velocity threshold, amount threshold."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

# ISO-8601 duration with an optional leading sign: days, hours, minutes and
# seconds (only seconds may carry a fraction), e.g. P1D, PT1M, PT0.5S.
ISO_DURATION = (
    r"^([+-]?)P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?"
    r"(?:([0-9]+)(?:\.([0-9]{1,9}))?S)?)?$"
)
# Short form: an integer followed by a unit, e.g. 90s, 500ms, 2h.
SHORT_DURATION = r"^([+-]?[0-9]+)(ns|us|ms|s|m|h|d)$"

# Length of each short-form unit in nanoseconds.
UNIT_NANOS = {
    "ns": 1,
    "us": 1_000,
    "ms": 1_000_000,
    "s": 1_000_000_000,
    "m": 60_000_000_000,
    "h": 3_600_000_000_000,
    "d": 86_400_000_000_000,
}


def duration_nanos(text: str) -> int | None:
    """Length in nanoseconds of an ISO-8601 or short-form duration, or None."""
    if text is None:
        return None
    s = text.strip()
    m = re.match(ISO_DURATION, s.upper())
    if m and not s.upper().endswith("T") and any(m.group(i) for i in range(2, 6)):
        sign = -1 if m.group(1) == "-" else 1
        days, hours, minutes, secs = (int(m.group(i) or 0) for i in range(2, 6))
        frac = (m.group(6) or "").ljust(9, "0")
        total = ((days * 24 + hours) * 60 + minutes) * 60 + secs
        return sign * (total * 1_000_000_000 + int(frac or 0))
    m = re.match(SHORT_DURATION, s.lower())
    if m:
        return int(m.group(1)) * UNIT_NANOS[m.group(2)]
    return None


def parse_duration_ms(value) -> int:
    """Window or grace length in whole milliseconds.

    Accepts an int (milliseconds), a ``datetime.timedelta`` or duration text.
    Raises ``ValueError`` for text that does not parse or is not a whole
    number of milliseconds.
    """
    if isinstance(value, bool):
        raise ValueError(f"not a duration: {value!r}")
    if isinstance(value, int):
        return value
    if hasattr(value, "total_seconds"):
        nanos = (value.days * 86_400 + value.seconds) * 1_000_000_000 + value.microseconds * 1_000
    else:
        nanos = duration_nanos(str(value))
    if nanos is None or nanos % 1_000_000:
        raise ValueError(f"not a whole number of milliseconds: {value!r}")
    return nanos // 1_000_000

# 36,000 years: sums of a few such lengths and a time still fit in 64 bits.
LONGEST_US = 1 << 60


@dataclass(frozen=True)
class Rules:
    """One rule set.  Both thresholds are inclusive.

    ``grace_ms`` keeps a window open that much longer after its end; 0 means a
    window closes as soon as any later event reaches its end.
    """

    window_ms: int = 60_000
    velocity_threshold: int = 5
    amount_threshold: Decimal = Decimal(1000)
    grace_ms: int = 0

    @classmethod
    def of(cls, window="PT1M", velocity=5, amount=1000, grace=0) -> Rules:
        return cls(
            window_ms=parse_duration_ms(window),
            velocity_threshold=int(velocity),
            amount_threshold=Decimal(str(amount)),
            grace_ms=parse_duration_ms(grace),
        )

    def __post_init__(self):
        if self.window_ms <= 0:
            raise ValueError("window size must be positive")
        if self.velocity_threshold <= 0:
            raise ValueError("velocity threshold must be positive")
        if self.grace_ms < 0:
            raise ValueError("grace period must not be negative")
        object.__setattr__(self, "amount_threshold", Decimal(str(self.amount_threshold)))

    @property
    def window_us(self) -> int:
        """The window in microseconds; a longer one than ``LONGEST_US`` never closes either way."""
        return min(self.window_ms * 1000, LONGEST_US)

    @property
    def grace_us(self) -> int:
        return min(self.grace_ms * 1000, LONGEST_US)


DEFAULT_RULES = Rules()
