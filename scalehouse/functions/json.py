"""Shredding JSON documents into typed columns.

Every top-level key is parsed once, as text, into one struct: a quoted
number ("80.5") and a bare number (80.5) then cast the same way, and a
wrapper object such as {"$oid": "..."} arrives as its JSON text so that the
value inside can be read with a path. Typed parsing would turn quoted
numbers into NULL and would fail on a bare scalar where a wrapper is
expected, which the documents contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Malformed documents must fail the job; single quotes and bare NaN are not JSON.
STRICT_JSON = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's cast to double would also take "80.5d", "NaN" or "0x1p3".
NOT_IN_NUMBERS = r"[^0-9.eE+, -]"
# Key of a marker that is parsed behind every document.
END = "_end_of_document"


def text_struct(keys: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys])


def one_object(doc: Column, keys: Sequence[str], numbers: Sequence[str] = ()) -> Column:
    """An array with one struct, whose field ``_doc`` is a struct of the given keys, all as text.

    Fails unless the text is exactly one JSON object. The parser alone stops after the first value and ignores what follows. So
    the text is parsed as the first element of an array whose second one is a marker: more than one value, or a bracket that ends
    the array early, moves or hides the marker. Values of the keys in ``numbers`` must look like decimal numbers; one test covers
    them all, since dozens of separate ones would cost half as much as the parse. NULL text gives a NULL struct.
    """
    both = F.from_json(F.concat(F.lit("["), doc, F.lit(f',{{"{END}":"1"}}]')), T.ArrayType(text_struct([*keys, END])), STRICT_JSON)

    def checked(parsed: Column) -> Column:
        fields = F.get(parsed, F.lit(0))
        sound = (F.size(parsed) == 2) & fields.isNotNull() & (F.get(parsed, F.lit(1)).getField(END) == "1")
        if numbers:
            sound = sound & ~F.concat_ws(",", *(fields.getField(k) for k in numbers)).rlike(NOT_IN_NUMBERS)
        refused = F.raise_error(F.lit("document is not exactly one JSON object, or holds other text in place of a number"))
        return F.struct(F.when(parsed.isNull() | sound, fields).otherwise(refused).alias("_doc"))

    # the lambda binds the parsed text, so that it is parsed once however often it is used
    return F.transform(F.array(both), checked)


def parse_text_fields(doc: Column, keys: Sequence[str]) -> Column:
    """Parse a text that is exactly one JSON object into a struct of the given keys, all as text."""
    return F.get(one_object(doc, keys), F.lit(0)).getField("_doc")


def unwrap_extended_json(wrapper_text: Column, inner_key: str) -> Column:
    """Read ``inner_key`` (for example ``$date``) from an Extended-JSON wrapper.

    A bare scalar in place of the wrapper, or a missing key, gives NULL.
    """
    return F.get_json_object(wrapper_text, f"$.{inner_key}")


def shred_json(df: DataFrame, source: str, fields: Sequence[tuple[str, str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Turn a JSON text column into typed columns.

    ``fields`` holds (path, column, type) triples; a path is a top-level key
    or ``key.inner`` for a wrapper. Casts are strict (ANSI), so a value that
    does not fit its type fails the job. ``keep`` names input columns to
    carry through unchanged.
    """
    keys = list(dict.fromkeys(path.split(".", 1)[0] for path, _, _ in fields))
    numbers = [path for path, _, kind in fields if kind == "double" and "." not in path]
    # The parse sits behind a generator: Catalyst pushes filters on the typed
    # columns down to the parsed struct but not past the generator, so a
    # filter never re-parses the document.
    parsed = df.select(*keep, F.inline(one_object(F.col(source), keys, numbers)))
    columns = []
    for path, name, kind in fields:
        top, _, inner = path.partition(".")
        text = F.col("_doc").getField(top)
        if inner:
            text = unwrap_extended_json(text, inner)
        columns.append(text.cast(kind).alias(name))
    return parsed.select(*keep, *columns)


def top_level_keys(doc: Column) -> Column:
    """The distinct top-level keys of a text that is exactly one JSON object; fails for anything else."""
    return F.when(parse_text_fields(doc, []).isNotNull(), F.array_distinct(F.json_object_keys(doc)))
