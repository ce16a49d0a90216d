"""Turn payment advices into one table of settled entries, with Spark."""

from remitmill.session import build_session, configure

__all__ = ["build_session", "configure"]
