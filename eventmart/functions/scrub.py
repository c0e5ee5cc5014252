"""Redaction of local file paths in free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

DEFAULT_PROJECT_ROOT = "/srv/incident-marts"

# Placeholders for the project root and for any other local path.
PROJECT_TOKEN, PATH_TOKEN = "<project>", "<path>"

# Path prefix patterns, applied in order. The run log set matches macOS home directories and Windows drive
# paths with escaped backslashes; the broader set also covers all drive paths and Linux home directories.
RUN_LOG_PATH_PATTERNS = (r"/Users/", r"[A-Za-z]:\\\\")
LOCAL_PATH_PATTERNS = (r"(?<![A-Za-z0-9])[A-Za-z]:[\\/]", r"/(?:Users|home|root)/")

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}++"


def hide_paths(
    text: Column,
    starts: Sequence[str] = LOCAL_PATH_PATTERNS,
    project_root: str = DEFAULT_PROJECT_ROOT,
) -> Column:
    """Redact the project root, then each path from a prefix in ``starts`` up to the next whitespace."""
    text = replace(text, lit(project_root), lit(PROJECT_TOKEN))
    for prefix_pattern in starts:
        text = regexp_replace(
            text, prefix_pattern + _NON_WHITESPACE_PATTERN, PATH_TOKEN
        )
    return text
