"""Reference definitions of the queries in DuckDB SQL. Tests validate the Spark results against them.

Each file in a ``sql`` folder contains one SELECT and is named after its result. It reads the input tables
and any other definitions declared as dependencies in its ``-- uses:`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statements(*more_folders: Path) -> dict[str, str]:
    """Return each definition by name, with dependencies inlined as CTEs so it needs only the input tables."""
    folders = (Path(__file__).parent, *more_folders)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    dependencies = {
        name: re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql)))
        for name, sql in sql_by_name.items()
    }

    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        required_ctes[name] = [
            *dict.fromkeys(
                cte for dep in dependencies[name] for cte in required_ctes[dep]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in required_ctes.items()
    }
