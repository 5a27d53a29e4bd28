"""Reference SQL implementations of the queries, run by DuckDB against a snapshot's tables.

These statements define each query's result as directly as possible, with no regard for scale, and
the tests validate the Spark code against them. Each is in the `sql` folder of its query's package.
`{{name}}` or `{{name argument}}` is a placeholder for a shared fragment from the `sql` folder next
to this module, in which `$1` is replaced with the argument.
"""

import re
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+) ?([\w.]*)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` with all fragments expanded."""
    return expand_fragments(
        (files("bankstrata") / package / "sql" / f"{name}.sql").read_text("utf-8")
    )


def expand_fragments(statement: str) -> str:
    """Recursively replace each placeholder with its SQL fragment."""

    def render_fragment(match: re.Match) -> str:
        text = (files("bankstrata") / "sql" / f"{match[1]}.sql").read_text("utf-8")
        return expand_fragments(text.strip().replace("$1", match[2]))

    return _FRAGMENT_PATTERN.sub(render_fragment, statement)
