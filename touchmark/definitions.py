"""Reference SQL definitions of the jobs' output with default arguments.

Each ``.sql`` file is stored next to the job it describes and is written for DuckDB, over views named after the input
tables; ``${name}`` expands to another file's statement. The files favour clarity over scalability, which makes
them both a readable specification and an independent check of the Spark code.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name`` and expand its includes. For an exact job, ``name`` is its function name."""
    path = next(_PACKAGE_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"{name} has no SQL definition")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql_definition(match[1]),
        path.read_text(encoding="utf-8"),
    )
