"""Column expressions shared by the operators; all run inside the JVM."""

from sendwise.functions.keys import keyed_uniform
from sendwise.functions.text import normalise_category, parse_issue_time, epoch_micros
from sendwise.functions.stats import erfc

__all__ = ["keyed_uniform", "normalise_category", "parse_issue_time", "epoch_micros", "erfc"]
