"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``.sql`` file sits in a ``sql`` folder beside the module that computes the
same result with Spark; the tests run both over the same tables and compare.
Money means are worked in integer cents so that DuckDB and Spark agree to the
last digit: a mean rounded half away from zero is
``sign(s) * ((2*|s| + n) // (2n))`` cents for a cent sum ``s`` over ``n`` values.
A file can build on another query of its folder by naming it in double braces.
"""

from __future__ import annotations

import re
from importlib import resources


def load(package: str, name: str) -> str:
    text = resources.files(package).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{load(package, other[1])})", text)
