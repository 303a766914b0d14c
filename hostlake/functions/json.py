"""Journal JSON: one-object check and typed key lookups on VARIANT values.

A journal record is a line holding exactly one JSON object.  ``try_parse_json``
stops after the first value, so trailing text has to be ruled out separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.functions.ints import strict_int64

# A JSON string literal, escapes included, in the unrolled possessive form so
# the regex engine does not recurse once per character of long messages.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _step(ch: Column) -> Column:
    return F.when(ch.isin("{", "["), 1).otherwise(-1)


def _one_group(brackets: Column) -> Column:
    """True when a string of brackets closes back to depth 0 exactly once, at its end."""
    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes")),
        lambda acc, ch: F.struct(
            (acc["depth"] + _step(ch)).alias("depth"),
            (acc["closes"] + F.when(acc["depth"] + _step(ch) == 0, 1).otherwise(0)).alias("closes"),
        ),
        lambda acc: (acc["depth"] == 0) & (acc["closes"] == 1),
    )


def with_single_object(df: DataFrame, line: str = "line", out: str = "_v") -> DataFrame:
    """Add ``out``: the VARIANT of ``line`` when it is exactly one JSON object
    (JSON white space around it allowed), else NULL.

    ``json_array_length('[' || line || ']') = 1`` proves there is nothing after
    the first value, unless the wrapper was closed early by a ``]`` that follows
    the object's closing ``}``.  Only lines where a ``}`` is followed by ``]`` or
    white space take the exact bracket scan.  Two one-element ``inline`` steps
    keep the parse from being copied into every later use of the value.
    """
    text = F.col(line)
    first = df.select(
        "*",
        F.inline(F.array(F.struct(
            F.try_parse_json(text).alias("_p"),
            F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("_n"),
        ))),
    )
    suspicious = text.contains("}]")
    for ws in (" ", "\t", "\r", "\n"):
        suspicious = suspicious | text.contains("}" + ws)
    # The first value is known to be valid here, so its first character tells its type.
    ok = (
        text.rlike(r"\A[ \t\r\n]*\{")
        & (F.col("_n") == 1)
        & F.when(suspicious, exact_single_value(text)).otherwise(F.lit(True))
    )
    second = first.select("*", F.explode(F.array(F.when(ok, F.col("_p")))).alias(out))
    return second.drop("_p", "_n")


def exact_single_value(text: Column) -> Column:
    """For text whose first value is a valid JSON object: true when nothing but white space follows it.

    String literals are blanked, then the remaining brackets must close back
    to depth 0 exactly once, at the last non-blank character.
    """
    blanked = F.regexp_replace(text, _STRING_LITERAL, '""')
    return blanked.rlike(r"\}[ \t\r\n]*\z") & _one_group(F.regexp_replace(blanked, r"[^\[\]{}]", ""))


def _path(key: str) -> str:
    return "$." + key


def variant_string(v: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string (the empty string included), else NULL."""
    x = F.variant_get(v, _path(key), "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def variant_int(v: Column, key: str) -> Column:
    """bigint of ``key`` when it is a JSON string holding a strict base-10 int64, else NULL."""
    return strict_int64(variant_string(v, key))


def with_strings(df: DataFrame, keys: list[str], v: str = "_v", out: str = "_s") -> DataFrame:
    """Add ``out``: a struct with each of ``keys`` of the object ``v``, where its value is a JSON string (the
    empty string included), else NULL.

    The object is searched once for all keys, and one-element ``explode`` steps keep that from being
    repeated for every later use of a value.
    """
    wanted = ", ".join(f"`{k}`: variant" for k in keys)
    found = df.select("*", F.explode(F.array(F.try_variant_get(F.col(v), "$", f"struct<{wanted}>"))).alias("_found"))
    value = lambda k: F.col("_found")[k]
    strings = [F.when(F.schema_of_variant(value(k)) == "STRING", F.variant_get(value(k), "$", "string")).alias(k) for k in keys]
    return found.select("*", F.explode(F.array(F.struct(*strings))).alias(out)).drop("_found")
