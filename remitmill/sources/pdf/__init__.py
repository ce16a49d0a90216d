"""Extract per-page text from PDF files through a series of DataFrame transformations.

Each file is exploded into its objects. Joins on object numbers traverse the page tree and resolve each page's content,
forms and fonts. The text is exploded into words, which window functions position and group into lines. Python is used
only to decode stream filters and maintain the graphics state stack.

Supports unencrypted files with unfiltered, Flate, ASCII85 and hexadecimal streams; pages rotated by any angle; standard
fonts and fonts with explicit widths; and Unicode maps, common encodings and encoding differences. Anything else yields
a ``read_error`` rather than a best-effort result. Pass a custom ``decoder`` for such files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from remitmill.operators.relational import union_by_name
from remitmill.session import run_concurrently, small_batches
from remitmill.sinks.run_folder import RunFolder

# Takes a file's bytes and returns the text of each page.
Decoder = Callable[[bytes], list[str]]
NO_PAGES_ERROR = "The file has no pages."
