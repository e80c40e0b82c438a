"""Tokenizing and word normalization as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
# No-break and other Unicode spaces do not split tokens.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Narrow rule: these characters are deleted anywhere in a token: - + , . : ! &
NARROW_DELETE = r"[-+,.:!&]"
# Wide rule: these characters are deleted anywhere: , . ! " # $ % & ' ( ) * + ?
WIDE_DELETE = r"""[,.!"#$%&'()*+?]"""
# Characters U+0000 to U+0020 trimmed from both ends of a token by the narrow rule.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def tokens(line: Column) -> Column:
    """Array of the non-empty pieces of ``line`` split at runs of ASCII white space."""
    return F.filter(F.split(line, ASCII_SPACE_RUN), lambda t: t != "")


def normalize_narrow(token: Column) -> Column:
    """Trim edge control characters, lower-case (full Unicode mapping), delete - + , . : ! &."""
    return F.regexp_replace(F.lower(F.regexp_replace(token, EDGE_CONTROL, "")), NARROW_DELETE, "")


def normalize_wide(token: Column) -> Column:
    """Lower-case, then delete , . ! " # $ % & ' ( ) * + ? (hyphens and colons stay)."""
    return F.regexp_replace(F.lower(token), WIDE_DELETE, "")


RULES = {"narrow": normalize_narrow, "wide": normalize_wide}
