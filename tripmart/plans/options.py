"""Build options shared by the models."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Options:
    """How the models type and cap their output.

    money_scale     decimal places kept for distance and money (0 rounds to
                    whole units, half away from zero)
    separate_fees   carry yellow's airport_fee in its own fact column instead
                    of the ehail_fee slot it shares with green
    test_run_limit  cap every staging model and the fact at this many rows
                    (a quick test build); None builds everything
    """

    money_scale: int = 0
    separate_fees: bool = False
    test_run_limit: int | None = None


DEFAULT = Options()
