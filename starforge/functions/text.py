"""Column functions for normalizing free text and mapping it to canonical labels."""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import ColumnOrName

# Unicode whitespace, plus the four ASCII information separators.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Skip single plain spaces, which are already normalized, to avoid one replacement per word.
_IRREGULAR_WHITE_SPACE = rf"(?! (?!{WHITE_SPACE})){WHITE_SPACE}+"

_UPPER = r"\p{IsUppercase}"
_LOWER = r"\p{IsLowercase}"
_TITLE = r"\p{IsTitlecase}"
_ACRONYM = rf"[^{_LOWER}]{{0,3}}"
_SINGLE_CASE = rf"\A(?!{_ACRONYM}\z)(?:[^{_LOWER}{_TITLE}]*+|[^{_UPPER}{_TITLE}]*+)\z"
_CASED_RUN = rf"[{_UPPER}{_LOWER}{_TITLE}]+"

_ACCENT = r"[\u0300-\u036F]"

# Never occurs in normalized text, and its trailing space makes `initcap` start a new word.
_WORD_DELIMITER = "\x1f "


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim whitespace and collapse internal runs to a single space. Null becomes ''."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_WHITE_SPACE, " ")
    )


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize whitespace in a name and title-case it if it is all lowercase or all uppercase.

    Mixed case (McKay) and acronyms of up to three characters (DHL) are treated as intentional and
    preserved. A word starts after any uncased character, so o'fallon becomes O'Fallon and 3rd
    becomes 3Rd.
    """
    normalized = normalize_whitespace(text)
    delimited = F.regexp_replace(normalized, _CASED_RUN, f"{_WORD_DELIMITER}$0")
    title_cased = F.replace(F.initcap(delimited), F.lit(_WORD_DELIMITER))
    return F.when(F.rlike(normalized, F.lit(_SINGLE_CASE)), title_cased).otherwise(
        normalized
    )


def fill_unknown(normalized_text: ColumnOrName) -> Column:
    """Replace empty strings with 'Unknown'."""
    return F.regexp_replace(normalized_text, r"\A\z", "Unknown")


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Éclair matches ECLAIR. Other differences, such as Æ versus Ae, remain significant.
    """
    without_marks = F.regexp_replace(F.lower(text), _ACCENT, "")
    return F.translate(without_marks, *_build_accent_translation())


def label_key(text: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the matching label's 1-based index, or null. Ignores case and extra whitespace."""
    pairs = (f"{sql_text(label.lower())}, {key}" for key, label in enumerate(labels, 1))
    return F.try_element_at(
        F.expr(f"map({', '.join(pairs)})"), F.lower(normalize_whitespace(text))
    )


def label_at(key: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index."""
    return F.try_element_at(F.expr(f"array({', '.join(map(sql_text, labels))})"), key)


def canonical_label(text: str, labels: Sequence[str]) -> Column:
    """Return the matching label, or null.

    Matching ignores case and extra whitespace. Synonyms are not supported.
    """
    # Fast path: nearly all rows match exactly and can skip the regex.
    exact_match = F.expr(
        f"IF({text} IN ({', '.join(map(sql_text, labels))}), {text}, NULL)"
    )
    return F.coalesce(exact_match, label_at(label_key(text, labels), labels))


def sql_text(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the `translate` arguments that map accented lowercase letters to their base letters."""
    base_letters = {
        "\N{GREEK SMALL LETTER FINAL SIGMA}": "\N{GREEK SMALL LETTER SIGMA}"
    }
    for letter in filter(str.islower, map(chr, range(0x2000))):
        stripped = re.sub(_ACCENT, "", unicodedata.normalize("NFD", letter))
        if len(stripped) == 1 and stripped != letter:
            base_letters[letter] = stripped
    return "".join(base_letters), "".join(base_letters.values())
