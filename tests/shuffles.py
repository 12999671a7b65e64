"""Helpers for inspecting the shuffles in a DataFrame's physical plan."""

import io
import re
from contextlib import redirect_stdout
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleInfo(NamedTuple):
    columns: list[str]
    tasks: int


def get_shuffles(df: DataFrame) -> list[ShuffleInfo]:
    """Return the input columns and output partition count of each shuffle in the plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_pattern = (
        r"^\(\d+\) Exchange\nInput .*?: (.*)\nArguments: .*, (\d+)\), [A-Z_]+"
    )
    matches = re.findall(exchange_pattern, plan.getvalue(), re.MULTILINE)
    return [
        ShuffleInfo(re.findall(r"(\w+)#", columns), int(tasks))
        for columns, tasks in matches
    ]
