"""DuckDB statements of what the deterministic jobs return.

Each statement reads the input tables as views named after them and is kept
beside the job it describes; this module only gathers them by job name, for
tests that compare a job's output with an independent engine.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the input tables."""
    from laborlens.plans import sql

    return dict(sql.STATEMENTS)
