"""Plain DuckDB statements of what the queries return, which the tests compare them with.

Each ``<name>.sql`` lies beside the query of that name. A file may select from another file by its
name; ``statement`` puts the files that it needs in front of it as common table expressions. The name
``a__of__b`` stands for the file ``a`` with the file ``b`` wherever ``payloads`` would be read.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_SEPARATOR = "__of__"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def exists(name: str) -> bool:
    return name in _files()


def _resolve_steps(name: str) -> dict[str, str]:
    """The text of ``name``, after that of everything that it needs."""
    file, _, source = name.partition(_DEPENDENCY_SEPARATOR)
    if source and file == "payloads":
        return _resolve_steps(source) | {name: f"SELECT * FROM {source}\n"}
    steps = {}

    def resolved(mention: re.Match) -> str:
        if not exists(mention[2].partition(_DEPENDENCY_SEPARATOR)[0]):
            return mention[0]
        other = mention[2] + (_DEPENDENCY_SEPARATOR + source if source else "")
        steps.update(_resolve_steps(other))
        return f"{mention[1]} {other}"

    text = re.sub(r"\b(FROM|JOIN|UNPIVOT) (\w+)", resolved, _files()[file])
    return steps | {name: text}


def build_statement(name: str) -> str:
    """One self-contained statement over views named after the input tables. Instants come out in UTC."""
    steps = ",\n".join(
        f"{step} AS (\n{text})" for step, text in _resolve_steps(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
