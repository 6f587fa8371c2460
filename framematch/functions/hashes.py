"""Column expressions for 64-bit perceptual hashes.

Tables store hashes as hex strings. Jobs operate on their *bits*: the same 64 bits as a signed long.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from framematch.functions import as_column

HASH_BITS = 64
HASH_PATTERN = r"\A[0-9a-fA-F]{1,16}\z"

# Hamming distance threshold above which images rarely look alike.
SIMILAR_BITS = 8

# Frames are bucketed by their Hamming distance to this hash of alternating ones and zeros.
PIVOT_HASH = 0xAAAAAAAAAAAAAAAA

# Band widths, most significant first. Hashes within Hamming distance 8 match exactly on at least one band.
BAND_WIDTHS = (8, 7, 7, 7, 7, 7, 7, 7, 7)
BAND_SHIFTS = tuple(HASH_BITS - end for end in accumulate(BAND_WIDTHS))


def to_signed_long(value: int) -> int:
    """Interpret the low 64 bits of ``value`` as a signed long."""
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def bits_literal(value: int) -> Column:
    """Return a long literal holding the low 64 bits of ``value``."""
    return F.lit(to_signed_long(value)).cast("long")


def is_valid_hash(hex_hash: Column | str) -> Column:
    """Return true if the entire string consists of 1 to 16 hex digits. Never returns null."""
    return F.coalesce(as_column(hex_hash).rlike(HASH_PATTERN), F.lit(False))


def parse_valid_hash(hex_hash: Column | str) -> Column:
    """Parse an already validated hex hash into a signed long.

    The result is non-nullable, which prevents joins from parsing every hash a second time for the
    null check on the join key.
    """
    return F.coalesce(F.conv(hex_hash, 16, -10).cast("long"), F.lit(0))


def hash_bits(hex_hash: Column | str) -> Column:
    """Parse a hex hash into a signed long, or return null if it is invalid."""
    return F.when(is_valid_hash(hex_hash), parse_valid_hash(hex_hash))


def hash_to_hex(bits: Column | str) -> Column:
    """Format a hash in its canonical form of 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def hash_number(bits: Column | str) -> Column:
    """Return the unsigned value of a hash as a decimal."""
    return F.conv(F.hex(bits), 16, 10).cast("decimal(20,0)")


def hash_to_binary(bits: Column | str) -> Column:
    """Format a hash as 64 binary digits, most significant first."""
    return F.lpad(F.bin(bits), HASH_BITS, "0")


def flip_sign(bits: Column | str) -> Column:
    """Flip the sign bit so that the long sorts in unsigned hash order. This is its own inverse."""
    return as_column(bits).bitwiseXOR(bits_literal(1 << 63))


def hamming(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance (0 to 64) between two hashes."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def digit_distance(left: Column | str, right: Column | str) -> Column:
    """Count the hex digits (0 to 16) that differ between two hashes."""
    diff_bits = as_column(left).bitwiseXOR(as_column(right))
    for shift in (1, 2):
        diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
    return F.bit_count(diff_bits.bitwiseAND(bits_literal(0x1111111111111111)))


def pivot_bucket(bits: Column | str) -> Column:
    """Return the Hamming distance from a hash to the fixed pivot."""
    return hamming(bits, bits_literal(PIVOT_HASH))


def band_values(bits: Column | str) -> Column:
    """Split a hash into an array of unsigned band values."""
    return F.array(
        *(
            F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1).cast("int")
            for width, shift in zip(BAND_WIDTHS, BAND_SHIFTS)
        )
    )
