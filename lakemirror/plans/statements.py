"""Reference DuckDB SQL for each job's expected result, written independently of the Spark code.

Each statement is stored next to its job, in a file named after the job, and reads the capture's
tables as views. ``terms.sql`` defines shared CTEs such as ``data_message``, ``change`` and
``live_row``. The tests compare each job's output with the result of its statement.
"""

from __future__ import annotations

from pathlib import Path

PLANS_DIR = Path(__file__).parent
_SHARED_CTES_PATH = PLANS_DIR / "terms.sql"


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that defines the shared CTEs."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_statements(directory: Path = PLANS_DIR) -> dict[str, str]:
    """Recursively load the SQL statements under ``directory``, keyed by job name."""
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8"))
        for file in sorted(directory.rglob("*.sql"))
        if file != _SHARED_CTES_PATH
    }
