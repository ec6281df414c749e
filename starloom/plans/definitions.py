"""Load the reference SQL definitions stored alongside the jobs.

Each ``<name>.sql`` defines an expected result in straightforward DuckDB SQL, not optimized for scale, and the
tests compare the job of the same name against it. A definition may read source tables and other definitions.
Prefixing its name with one of the ``VARIANTS`` runs it on different input: ``later_dim_products`` is
``dim_products`` with ``later_crm_prd_info`` in place of ``crm_prd_info``.
"""

import re
from functools import cache
from pathlib import Path

VARIANTS = ("later", "merged", "sent")

_TABLE_NAME_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")


@cache
def _texts() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in package_dir.rglob("*.sql")
    }


def _text(name: str) -> str | None:
    variant, _, base_name = name.partition("_")
    if name in _texts() or variant not in VARIANTS or base_name not in _texts():
        return _texts().get(name)

    def resolve_variant_table(match: re.Match) -> str:
        return f"{variant}_{match[0]}" if _text(f"{variant}_{match[0]}") else match[0]

    return _TABLE_NAME_PATTERN.sub(resolve_variant_table, _texts()[base_name])


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_texts())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, with the definition's dependencies as CTEs."""
    ctes = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and (sql := _text(cte_name)):
            for table in _TABLE_NAME_PATTERN.findall(sql):
                add_cte(table)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
