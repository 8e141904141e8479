"""Reference implementations of each job in plain DuckDB SQL over a dataset's tables.

The queries live in the ``sql`` directory beside the code they describe. They are not built to scale
and share no logic with the Spark code, so they serve as an independent test oracle.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load ``<name>.sql``, expanding each ``{{other}}`` to a subquery loaded from ``other.sql``."""
    paths = [
        path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise FileNotFoundError(f"expected one {name}.sql, found {len(paths)}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], *extra_roots)})",
        template,
    )
