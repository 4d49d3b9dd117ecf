"""Reference SQL for DuckDB, one file per report, stating what each report returns.

The tests run these over the same Parquet tables, registered as views under their table
names, and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
