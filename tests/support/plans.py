"""Looking at query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def physical_plan(frame: DataFrame) -> str:
    """The formatted plan. After ``collect`` it is the plan that was really executed."""
    with redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()
