"""Text decoding, matching, normalization and tokenization."""

import codecs
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Maps each accented lowercase Latin letter to its base letter, based on Unicode character names.
_BASE_LETTERS = {
    letter: found[1].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if (
        found := re.match(
            "LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(letter, "")
        )
    )
}

# Scripts that don't separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name.startswith("utf-8")


def decoded(raw_line: Column, encoding: str) -> Column:
    """Decode a raw line from a scan using ``encoding``, which must be UTF-8 or a single-byte superset of ASCII.

    Bytes that are undefined in the encoding map to the code point with the same value.
    """
    if is_utf8(encoding):
        return raw_line
    decoder = codecs.getincrementaldecoder(encoding)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if characters[:128] != list(map(chr, range(128))) or set(map(len, characters)) != {
        1
    }:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character"
        )
    replacements = {
        chr(byte): char
        for byte, char in enumerate(characters)
        if char not in (chr(byte), "\ufffd")
    }
    return translate(
        decode(raw_line.cast("binary"), "ISO-8859-1"),
        "".join(replacements),
        "".join(replacements.values()),
    )


def is_full_match(text: Column, pattern: str) -> Column:
    r"""Return whether all of ``text`` matches. Uses ``\z`` because Java's ``$`` allows a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, collapse whitespace and trim it. Accents are preserved."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def strip_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and remove accents and strokes from Latin letters."""
    translated = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits, in any script."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def extract_terms(text: Column | str) -> Column:
    """Tokenize ``text`` like ``words``, but use character bigrams for scripts written without spaces."""
    bigrams = regexp_extract_all(
        text,
        lit(
            f"(?=({_UNSPACED_SCRIPT_PATTERN}{{2}}|(?<!{_UNSPACED_SCRIPT_PATTERN}){_UNSPACED_SCRIPT_PATTERN}))"
        ),
        1,
    )
    words_and_bigrams = concat(
        words(regexp_replace(text, f"{_UNSPACED_SCRIPT_PATTERN}+", " ")), bigrams
    )
    return when(length(text) == octet_length(text), words(text)).otherwise(
        words_and_bigrams
    )
