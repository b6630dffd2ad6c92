"""Text expressions for catalog names and prompts.  No Python UDF involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that product text keeps: ASCII letters A-Z and a-z, the
# digits 1 to 9 (0 is not among them), the space, the Thai letters and signs
# U+0E01 to U+0E25, U+0E27 to U+0E3A and U+0E40 to U+0E4D (so U+0E26 and the
# Thai digits go), the curly single quotes U+2018 and U+2019, and the
# byte-order mark U+FEFF.  Everything else is deleted.
CLEAN_TEXT_PATTERN = (
    "[^A-Za-z1-9 \\x{0E01}-\\x{0E25}\\x{0E27}-\\x{0E3A}"
    "\\x{0E40}-\\x{0E4D}\\x{2018}\\x{2019}\\x{FEFF}]"
)
# The same whitelist with the digit 0 kept as well.
CLEAN_TEXT_PATTERN_WITH_ZERO = CLEAN_TEXT_PATTERN.replace("1-9", "0-9")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str, keep_zero: bool = False) -> Column:
    """Delete every character outside the whitelist; null stays null.

    Nothing is trimmed, collapsed, case-folded or normalised.  Characters
    beyond the Basic Multilingual Plane (emoji) are matched whole.
    """
    pattern = CLEAN_TEXT_PATTERN_WITH_ZERO if keep_zero else CLEAN_TEXT_PATTERN
    return F.regexp_replace(_col(text), pattern, "")


def present(text: Column | str) -> Column:
    """True when a text is neither null nor ''.  A single space is present."""
    c = _col(text)
    return c.isNotNull() & (c != F.lit(""))


def absent_to_null(text: Column | str) -> Column:
    """Map '' to null and keep every other value."""
    return F.nullif(_col(text), F.lit(""))


def product_prompt(name_en: Column | str, name_th: Column | str,
                   desc_en: Column | str, desc_th: Column | str) -> Column:
    """One English sentence from whichever names and descriptions are present.

    ``This product is {th}[ or {en}][ have the following description {d}].``
    where ``d`` joins the present descriptions, Thai first, with `` or ``.
    A null Thai name prints as ``None``; text is inserted unchanged.
    """
    en, th, d_en, d_th = (_col(c) for c in (name_en, name_th, desc_en, desc_th))
    name_part = F.when(present(en), F.concat(F.lit(" or "), en)).otherwise(F.lit(""))
    descriptions = F.concat_ws(" or ", absent_to_null(d_th), absent_to_null(d_en))
    desc_part = (F.when(present(d_th) | present(d_en),
                        F.concat(F.lit(" have the following description "), descriptions))
                 .otherwise(F.lit("")))
    return F.concat(F.lit("This product is "), F.coalesce(th, F.lit("None")),
                    name_part, desc_part, F.lit("."))


def implication_flag(term: Column | str, name: Column | str) -> Column:
    """1 when ``term`` occurs literally in ``name`` (case-sensitive), else 0.

    The empty term occurs in every name; a null term or name gives 0.
    """
    return F.coalesce(_col(name).contains(_col(term)), F.lit(False)).cast("int")


def equal_flag(a: Column | str, b: Column | str) -> Column:
    """1 when both texts are equal, two nulls included, else 0."""
    return _col(a).eqNullSafe(_col(b)).cast("int")
