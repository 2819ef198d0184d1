"""DataFrame-to-DataFrame operators, composable with ``DataFrame.transform``.

Beside the modules, ``<query>.sql`` files state in plain DuckDB SQL what
some queries return, over views named ``geo_events``, ``geo_events_delta``
and ``geo_cities``. They are written in a different form from the Spark
plans (brute-force ranking and pairing instead of arg-min and grid joins),
so agreement between the two is evidence that both are right.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    """Map query name to its SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
