"""DuckDB SQL that states what some queries return, over the tables registered as views.

Each ``<query>.sql`` file holds the final SELECT of one query; its first line
names the shared steps it builds on (``ledger_ctes.sql``, ``price_ctes.sql``,
``detail_ctes.sql``), which are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_STEPS = {"ledger": "ledger_ctes.sql", "prices": "price_ctes.sql", "detail": "detail_ctes.sql"}


def _read(name: str) -> str:
    return (_HERE / name).read_text(encoding="utf-8")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def query_sql(name: str) -> str:
    text = _read(f"{name}.sql")
    needs = text.splitlines()[0].split(":", 1)[1].split()
    if not needs:
        return _body(text)
    steps = ",\n".join(_body(_read(_STEPS[n])) for n in needs)
    return f"WITH {steps}\n{_body(text)}"


def all_sql() -> dict[str, str]:
    names = sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_ctes"))
    return {n: query_sql(n) for n in names}
