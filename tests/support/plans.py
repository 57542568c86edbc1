"""Reading the physical plans of jobs."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        df.explain("formatted")
    return printed.getvalue()


def get_plan_lines(df: DataFrame, label: str) -> list[str]:
    """The lines of the plan that start with a label such as ``ReadSchema``."""
    return [line for line in get_plan(df).splitlines() if line.startswith(label)]
