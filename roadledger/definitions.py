"""Reference SQL definitions that the Spark plans are tested against.

Each `.sql` file next to a plan defines one result in DuckDB SQL, written for simplicity rather than scale.
It references the fleet tables by name and declares dependencies on other definitions in its `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _texts()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
