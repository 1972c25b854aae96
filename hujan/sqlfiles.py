"""Load the reference SQL kept beside each query's code.

Each ``<name>.sql`` file states, in plain SQL over tables registered under
their own names, what the query of the same name returns. Tests run it on an
independent engine and compare. Parameters are written ``{name}``.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str, **params) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.format(**params) if params else text


def has_sql(package: str, name: str) -> bool:
    return resources.files(package).joinpath(f"{name}.sql").is_file()
