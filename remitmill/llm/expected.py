"""DuckDB reference queries that define the expected output of the corpus jobs, keyed by file stem."""

from pathlib import Path

EXPECTED_SQL = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(__file__).parent.glob("*.sql"))
}
