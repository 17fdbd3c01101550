"""Text standardization expressions."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

# Unicode whitespace, plus the four ASCII separator control characters treated as blank in extracts.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind keeps matching linear-time on text with long runs of inner whitespace.
_OUTER_WHITESPACE = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Temporary spaces are prefixed with NUL. An existing space after a NUL also gets a marker, so that
# it is preserved when the markers are removed.
_WORD_BOUNDARY_MARKER = "\0 "
_WORD_BOUNDARY_TARGETS = rf"{_CASED_LETTER}++|(?<=\x00) "
# Printable ASCII with no leading or trailing spaces, in which every run of letters is capitalized.
_CLEAN_TITLE_CASE_PATTERN = r"\A(?! )(?:[A-Z][a-z]*+(?![A-Z])|[ -@\[-`{-~])++(?<! )\z"

# Prefix match only: an email address must start with the form x@y.z.
_EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``d'ARO 3rd`` becomes ``D'Aro 3Rd``.

    ``initcap`` splits words only on spaces, so a temporary space is inserted before each run.
    """
    marked_text = regexp_replace(
        text, _WORD_BOUNDARY_TARGETS, f"{_WORD_BOUNDARY_MARKER}$0"
    )
    return replace(initcap(marked_text), lit(_WORD_BOUNDARY_MARKER))


def tidy(text: Column) -> Column:
    """Strip and title-case a name. Empty text returns null; whitespace-only text returns ''.

    Most names are already clean, so a cheap regex match lets them skip the rewrite.
    """
    return when(text.rlike(_CLEAN_TITLE_CASE_PATTERN), text).when(
        text != "", title_case(strip_whitespace(text))
    )


def valid_email(text: Column) -> Column:
    """Return the stripped, lowercase address, or null if it does not start like ``x@y.z``."""
    address = strip_whitespace(text)
    return when(address.rlike(_EMAIL_PATTERN), lower(address))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_padded(text: Column) -> Column:
    """Return whether the text starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def standardize_spelling(text: Column, spellings: Mapping[str, str]) -> Column:
    """Replace values that exactly match a listed variant with its canonical spelling."""
    replacements = [
        when(text == variant, canonical) for variant, canonical in spellings.items()
    ]
    return coalesce(*replacements, text)


def fit(text: Column, width: int) -> Column:
    """Truncate text to ``width`` code points."""
    return substring(text, 1, width)
