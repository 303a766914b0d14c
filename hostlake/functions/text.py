"""Journal MESSAGE decoding to valid UTF-8.

A message is either a JSON string or an array of byte values.  Bytes become
text where every maximal run of invalid UTF-8 turns into one U+FFFD, while a
real U+FFFD (EF BF BD) in the bytes stays itself.  ``make_valid_utf8`` alone
gives one U+FFFD per bad byte, so the bytes are cut at every real U+FFFD, each
piece is repaired and its U+FFFD runs collapsed, and the pieces are joined
with U+FFFD again.  Everything stays a JVM expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def bytes_to_text(byte_values: Column) -> Column:
    """Text of an array of byte values (0-255), with runs of invalid UTF-8 as one U+FFFD."""
    spaced = F.concat_ws(" ", F.transform(byte_values, lambda b: F.lpad(F.hex(b), 2, "0")))
    pieces = F.split(spaced, "EF BF BD")
    repaired = F.transform(
        pieces,
        lambda p: F.regexp_replace(
            F.make_valid_utf8(F.unhex(F.regexp_replace(p, " ", "")).cast("string")),
            REPLACEMENT + "+",
            REPLACEMENT,
        ),
    )
    return F.array_join(repaired, REPLACEMENT)


def _byte(number: Column) -> Column:
    """Integer part of a VARIANT number modulo 256, also beyond the range of 64-bit integers."""
    exact, rough = F.try_variant_get(number, "$", "decimal(38,9)"), F.try_variant_get(number, "$", "double")
    whole = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact))
    return F.coalesce(
        F.pmod(F.try_variant_get(number, "$", "bigint"), F.lit(256)), F.pmod(whole, F.lit(256)).cast("bigint"), F.pmod(rough, F.lit(256.0)).cast("bigint")
    )


def decode_message(message: Column) -> Column:
    """Decode a VARIANT message: strings pass, arrays of numbers are bytes, anything else is NULL.

    Numbers keep their integer part modulo 256; ``[]`` gives the empty string.
    """
    kind = F.schema_of_variant(message)
    items = F.try_variant_get(message, "$", "array<variant>")
    all_numbers = F.forall(items, lambda e: F.schema_of_variant(e).rlike(_NUMBER_TYPE))
    byte_values = F.transform(items, _byte)
    complete = F.forall(byte_values, lambda b: b.isNotNull())
    return (
        F.when(kind == "STRING", F.variant_get(message, "$", "string"))
        .when(kind.startswith("ARRAY") & all_numbers & complete, bytes_to_text(byte_values))
    )
