"""Loader for the reference SQL (DuckDB dialect) that defines each query's expected result.

Each package keeps its statements in its `sql` directory. They favor clarity over speed, and the tests
compare the Spark output against them. A `${name}` placeholder expands to the statement with that name.
"""

from pathlib import Path
from string import Template


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load `<package>/sql/<name>.sql` from this library or one of `extra_roots`, expanding placeholders recursively."""
    (path,) = (
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    )
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_statement(placeholder, *extra_roots)
            for placeholder in template.get_identifiers()
        }
    )
