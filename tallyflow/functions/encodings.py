"""Encoding detection and strict decoding, including single-byte encodings that Spark does not support."""

from __future__ import annotations

import codecs
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    lit,
    struct,
    substr,
    substring,
    translate,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARKS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

# Match well-formed UTF-16 in bytes decoded as Latin-1: non-surrogate code units or high/low surrogate pairs.
_UTF_16 = {
    "utf-16-le": ("UTF-16LE", r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"),
    "utf-16-be": ("UTF-16BE", r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z"),
}


def is_ascii_based(encoding: str) -> bool:
    """Return True if the line feed byte never occurs inside another character in this encoding."""
    return get_codec_name(encoding) not in _UTF_16


def decode_bytes(data: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8, UTF-16LE, UTF-16BE or a single-byte encoding, returning null for invalid input."""
    codec = get_codec_name(encoding)
    if codec == "utf-8":
        return try_validate_utf8(data.cast("string"))
    latin_1 = decode(data, "ISO-8859-1")
    if codec in _UTF_16:
        charset, well_formed_pattern = _UTF_16[codec]
        return when(latin_1.rlike(well_formed_pattern), decode(data, charset))

    charmap = {chr(byte): bytes([byte]).decode(codec, "ignore") for byte in range(256)}
    remapped = {byte: char for byte, char in charmap.items() if char not in (byte, "")}
    identity_pattern, valid_pattern = (
        rf"\A[{regex_literal(''.join(chars))}]*+\z"
        for chars in (
            [byte for byte in charmap if charmap[byte] == byte],
            [byte for byte in charmap if charmap[byte]],
        )
    )
    translated = translate(latin_1, "".join(remapped), "".join(remapped.values()))
    return when(latin_1.rlike(identity_pattern), latin_1).when(
        latin_1.rlike(valid_pattern), translated
    )


def decode_with_bom(data: Column, default_encoding: str) -> Column:
    """Decode bytes by their BOM, or `default_encoding` if absent, into a struct of `encoding` and BOM-free `text`."""

    def decode_as(encoding: str, content: Column) -> Column:
        return struct(
            lit(encoding.lower()).alias("encoding"),
            decode_bytes(content, encoding).alias("text"),
        )

    def add_bom_branch(fallback: Column, encoding: str) -> Column:
        bom = BYTE_ORDER_MARKS[encoding]
        has_bom = substring(data, 1, len(bom)) == lit(bom)
        return when(
            has_bom, decode_as(encoding, substr(data, lit(len(bom) + 1)))
        ).otherwise(fallback)

    return reduce(add_bom_branch, BYTE_ORDER_MARKS, decode_as(default_encoding, data))


def regex_literal(text: str) -> str:
    """Escape text for literal matching in a Java regex, inside or outside a character class."""
    return "".join(rf"\x{{{ord(char):X}}}" for char in text)


def get_codec_name(encoding: str) -> str:
    """Return the canonical Python codec name for an encoding supported by `decode_bytes`."""
    try:
        codec = codecs.lookup(encoding)
    except LookupError as error:
        raise ValueError(f"unknown encoding {encoding!r}") from error
    # A single-byte decoder emits a character for every byte without buffering.
    chars = [
        codec.incrementaldecoder("replace").decode(bytes([byte])) for byte in range(256)
    ]
    if codec.name not in ("utf-8", *_UTF_16) and not (
        all(chars) and chars[ord("\n")] == "\n"
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8, UTF-16LE, UTF-16BE nor a single-byte extension of ASCII"
        )
    return codec.name
