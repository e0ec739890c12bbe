"""Company-name normalisation for near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Legal-form words dropped from the end of a company name, repeatedly.
LEGAL_SUFFIXES = ("inc", "incorporated", "llc", "ltd", "limited", "gmbh", "co", "corp", "corporation", "sa", "plc")

_SUFFIX_TAIL = r"(?:(?:^| )(?:" + "|".join(LEGAL_SUFFIXES) + r"))+$"


def normalize_company_name(name: Column) -> Column:
    """Lower-case, keep letters, digits and spaces, collapse spaces, drop trailing legal suffixes.

    Accents are kept, so ``é`` and ``e`` stay different letters.  A name made
    only of punctuation or legal words normalises to the empty string.
    """
    s = F.lower(name)
    s = F.regexp_replace(s, r"[^\p{L}\p{Nd} ]", "")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return F.regexp_replace(s, _SUFFIX_TAIL, "")
