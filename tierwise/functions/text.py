"""SQL string escaping."""


def sql_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
