"""DuckDB SQL that states what a job returns, kept beside the jobs as ``<job>.sql`` files.

Each file reads the store and feed tables as views under their own names and applies the
job's default parameters, so a job can be checked against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    return resources.files("lavka.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("lavka.plans").iterdir() if p.name.endswith(".sql"))
