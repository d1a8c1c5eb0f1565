"""Safe stored file names for uploaded media.

The rule: decompose Unicode (NFKD) and drop what is not ASCII, so accented
letters keep their base letter; turn ``/`` into a space; join the white-space
separated parts with ``_``; keep only ``A-Z a-z 0-9 _ . -``; strip ``.`` and
``_`` from both ends.  Applying it twice changes nothing.

Spark has no Unicode normalisation function, so the first step is a small
Arrow-batched pandas UDF; the rest are JVM regular expressions.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so tasks run even
# where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from meetinghouse.functions.columns import col

# ASCII white space as Python's str.split() sees it.
_WS = r"[\s\x1c-\x1f]"


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character."""
    return s.map(_fold)


def safe_name(c: str | Column) -> Column:
    folded = ascii_fold(col(c))
    spaced = F.regexp_replace(folded, "/", " ")
    trimmed = F.regexp_replace(spaced, rf"^{_WS}+|{_WS}+$", "")
    joined = F.regexp_replace(trimmed, rf"{_WS}+", "_")
    kept = F.regexp_replace(joined, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(kept, r"^[._]+|[._]+$", "")


def media_path(c: str | Column, prefix: str = "uploads/") -> Column:
    """Where an upload named ``c`` is stored: the prefix plus its safe name."""
    return F.concat(F.lit(prefix), safe_name(c))


def safe_name_py(text: str) -> str:
    """The same rule in plain Python, for checking results."""
    import re
    t = _fold(text).replace("/", " ")
    t = "_".join(t.split())
    t = re.sub(r"[^A-Za-z0-9_.\-]", "", t)
    return t.strip("._")
