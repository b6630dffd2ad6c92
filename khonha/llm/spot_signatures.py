"""Document fingerprints from spot signatures, with native expressions only.

A spot signature is a common word, the anchor, with the two content words that
follow it.  Common words stand in running text and hardly ever in menus, tables
or link lists, so the signatures describe what a page says.  Stretches without
signatures are described by their pairs of neighbouring words.  Only the words
before a place decide which of the two holds there, so a text and a copy with
another end keep the parts of their common start.  A fingerprint is the sorted
set of a text's part hashes, and two texts are as alike as their sets overlap.  The lengths of two sets bound their overlap, so sets that
are too different in length are told apart without a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
ANCHORS = ("the of and to in is that it for on was with as be by at this are "
           "der die und das den von zu mit sich des auf ist dem nicht ein eine auch "
           "le la les et un une du que dans qui est pour pas au sur "
           "el los las del en por con para su al").split()
CHAIN = 2
# Words after a signature that it stands for; later ones are described by pairs.
REACH = 12


def spot_signatures(text: Column) -> Column:
    """Sorted distinct 64-bit hashes of a text's spot signatures and word pairs.

    Pairs are taken from the words before the first signature and from those
    more than ``REACH`` words after the last one.  A text without words is
    described by itself.  Null counts as empty.
    """
    anchor = "(?:" + "|".join(ANCHORS) + ") "
    signature = rf"{anchor}(?:(?!{anchor})\S+ ){{{CHAIN}}}"
    lower = F.lower(F.coalesce(text, F.lit("")))
    plain = F.concat(F.lit(" "), F.regexp_replace(lower, r"\P{L}+", " "), F.lit(" "))
    spots = F.regexp_extract_all(plain, F.lit(rf"(?<= )(?=({signature}))"), F.lit(1))
    bare = F.regexp_replace(
        plain, rf"(?<= ){signature}(?:(?!{signature})\S+ ){{0,{REACH}}}", "")
    pairs = F.regexp_extract_all(bare, F.lit(r"(?<= )(?=(\S+ (?:\S+ )?))"), F.lit(1))
    # Through a one-element array, so that the search runs once for both uses.
    parts = F.transform(F.array(F.concat(spots, pairs)), lambda found: F.when(
        F.size(found) > 0, found).otherwise(F.array(lower)))[0]
    return F.array_sort(F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part))))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: equal sets, and so equal texts, give equal strings."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard overlap of two signature sets, 0 to 1.

    Overlaps below ``least`` count as 0; sets whose lengths alone rule out more
    are then not compared.
    """
    most = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    overlap = common / (F.size(a) + F.size(b) - common)
    return F.when(a == b, 1.0).when(most < least, 0.0).otherwise(
        F.when(overlap < least, 0.0).otherwise(overlap))


def compare_texts(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited copies, and their likeness.

    ``rows`` has doc_id, text, edited (a changed copy of the text) and other (a
    text to tell it from); null counts as empty, other columns are ignored.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the other text).
    """
    texts = rows.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c)
                                    for c in ("text", "edited", "other")])
    spots = texts.select("*", *[spot_signatures(F.col(c)).alias(f"{c}_spots")
                                for c in ("text", "edited", "other")])
    return spots.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text_spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("text_spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("text_spots"), F.col("other_spots")).alias("near_next"))
