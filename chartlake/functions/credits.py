"""Credits: the ``artist_names`` text of a chart entry.

Spotify and Deezer join acts with ``", "``. An act's own name may contain
``&`` (``Sol & Mar``), so only the exact comma-space separates acts, with no
trimming or case folding. YouTube writes ``A``, ``A & B`` or ``A, B & C``,
which cannot be split back reliably and is never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between acts in Spotify and Deezer credits.
CREDIT_SEPARATOR = ", "
# The separator YouTube puts before the last act.
LAST_ACT_SEPARATOR = " & "


def split_credits(credits: Column) -> Column:
    """``'A, B & C, D'`` -> ``['A', 'B & C', 'D']``; NULL stays NULL, ``''`` gives ``['']``.

    ``split`` takes a regular expression; the separator has no metacharacters.
    """
    return F.split(credits, CREDIT_SEPARATOR, -1)


def credit_count(credits: Column) -> Column:
    """Number of credited acts; NULL for NULL credits, 1 for ``''``."""
    return F.when(credits.isNotNull(), F.size(split_credits(credits)))


def youtube_credits(credits: Column) -> Column:
    """``'A, B, C'`` as YouTube writes it: ``'A, B & C'``; one act stays as it is."""
    return F.regexp_replace(credits, rf"(?s)^(.*){CREDIT_SEPARATOR}", f"$1{LAST_ACT_SEPARATOR}")


def _names(artists: Column) -> Column:
    """Non-NULL ``name`` fields of an array of artist records, in order."""
    names = F.transform(F.coalesce(artists, F.array()), lambda a: a["name"])
    return F.filter(names, lambda n: n.isNotNull())


def comma_credits(artists: Column) -> Column:
    """Artist records -> ``'A, B, C'``; an empty or missing list gives ``''``."""
    return F.array_join(_names(artists), CREDIT_SEPARATOR)


def ampersand_credits(artists: Column) -> Column:
    """Artist records -> ``'A'``, ``'A & B'`` or ``'A, B & C'``; none gives ``''``."""
    names = _names(artists)
    n = F.size(names)
    return F.when(n < 3, F.array_join(names, LAST_ACT_SEPARATOR)).otherwise(
        F.concat(
            F.array_join(F.slice(names, 1, n - 1), CREDIT_SEPARATOR),
            F.lit(LAST_ACT_SEPARATOR),
            F.element_at(names, -1),
        )
    )
