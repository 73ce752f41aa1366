"""Reference SQL statements that define each job's expected output.

Each `.sql` file is stored next to its job and queries the input tables. Statements use the DuckDB
dialect and are not optimized for scale. A `${name}` placeholder references another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    dependencies = {
        match["braced"] for match in template.pattern.finditer(template.template)
    } - {None}
    return template.safe_substitute({dep: load_statement(dep) for dep in dependencies})
