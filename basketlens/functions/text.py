"""Text rules for free-typed sheet values.

The rules follow Python's ``str.strip`` and ``str.title``, which is how the shop's
exports have always been normalised: ``net-banking`` becomes ``Net-Banking`` and
``UPI`` becomes ``Upi``. Spark's ``trim`` without arguments only removes spaces and
``initcap`` only starts words after spaces, so both are refined here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text: every Unicode space separator (Zs),
# the line and paragraph separators, the ASCII controls tab to carriage return,
# NEXT LINE (U+0085) and the information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Split text after every character that is not an upper, lower or title case letter,
# so each piece is one run of letters plus at most one trailing separator.
_AFTER_UNCASED = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"

# The gender labels a cleaned customer row may carry; anything else is Unknown.
GENDERS = ["Male", "Female", "Other", "Unknown"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; blank text becomes ''."""
    return F.trim(_col(c), F.lit(WHITESPACE))


# Text made only of ASCII letters and spaces, where Spark's initcap already
# capitalises exactly the letters that start a run.
_LETTERS_AND_SPACES = r"^[A-Za-z ]*\z"


def title_case(c: Column | str) -> Column:
    """Start every run of letters upper case and lower-case the rest of the run.

    Plain letters-and-spaces text (most values) takes the code-generated ``initcap``
    path; other text is split after every non-letter and each piece capitalised.
    """
    c = _col(c)
    pieces = F.split(c, _AFTER_UNCASED)
    general = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(c.rlike(_LETTERS_AND_SPACES), F.initcap(c)).otherwise(general)


def normalize_gender(c: Column | str) -> Column:
    """Null becomes Unknown; stripped, title-cased text outside the four labels too."""
    cleaned = title_case(strip_space(F.coalesce(_col(c), F.lit("Unknown"))))
    return F.when(cleaned.isin(GENDERS), cleaned).otherwise(F.lit("Unknown"))


def normalize_payment_method(c: Column | str) -> Column:
    """Null becomes Unknown; otherwise strip and title-case, keeping inner spacing."""
    return title_case(strip_space(F.coalesce(_col(c), F.lit("Unknown"))))


def normalize_delivered(c: Column | str) -> Column:
    """Null becomes No; strip and title-case; True and False become Yes and No.

    A boolean input (a true/false spreadsheet cell) is first written as True/False.
    Other values such as ``Y``, ``1`` or ``Pending`` are kept as they normalise.
    """
    text = F.coalesce(_col(c).cast("string"), F.lit("No"))
    # Spark writes booleans as lower-case text, which title-casing turns into True/False.
    cleaned = title_case(strip_space(text))
    return (
        F.when(cleaned == "True", F.lit("Yes"))
        .when(cleaned == "False", F.lit("No"))
        .otherwise(cleaned)
    )
