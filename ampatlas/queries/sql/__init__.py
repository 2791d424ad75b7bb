"""What the queries return, stated independently in DuckDB SQL. The tests compare each query with its statement.

A file here is named after its query. Files under `steps/` are shared intermediate results. A statement may use
any other file's name as a table, and `statement` puts those in front of it as common table expressions.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """A self-contained statement over the input tables."""
    files = {path.stem: path for path in _SQL_FOLDER.rglob("*.sql")}
    texts: dict[str, str] = {}

    def include(step: str) -> None:
        text = files[step].read_text(encoding="utf-8")
        for used in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if used in files and used not in texts:
                include(used)
        texts[step] = text

    include(name)
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in texts.items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
