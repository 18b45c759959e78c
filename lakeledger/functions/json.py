"""Reading JSON record text without losing how numbers were written.

Spark's JSON reader re-renders a bare number it reads into a text field
(``12345678.90`` becomes ``1.23456789E7``).  Staging must keep the source
text, so before parsing, every bare number and boolean value is wrapped in
quotes.  The rewrite is a single regular-expression pass, one match for each
bare value, that steps over whole string literals, so digits inside strings are
never touched; it only quotes
tokens that are strict JSON numbers in value position, so text that was not
valid JSON stays invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written as an unrolled loop without backtracking: plain characters
# are consumed iteratively, so long texts do not deepen the regex engine's
# recursion (only escape sequences start a new group iteration).  Java reads
# them faster in an atomic group than by a possessive quantifier.
_STRING_LITERAL = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_BARE_SCALAR = (
    r"(?<![0-9A-Za-z.+\-])"
    r"(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)"
    r"(?![0-9A-Za-z.+\-])(?!\s*:)"
)
# All text up to the next bare scalar, then the scalar.  \G ties each match to the end of the last one, so the
# text after the last scalar is read once and not again from each of its characters.
_UP_TO_SCALAR = rf'\G((?:[^"0-9tf\-]++|{_STRING_LITERAL}|(?!{_BARE_SCALAR})["0-9tf\-])*+)({_BARE_SCALAR})'


def quote_bare_scalars(text: Column) -> Column:
    """Rewrite JSON text so bare numbers and booleans become JSON strings of the same text."""
    return F.regexp_replace(text, _UP_TO_SCALAR, '$1"$2"')


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false"}
_END = "_end_of_text"


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of text leaves; NULL unless the text is one strict JSON object.

    A field of another shape than the schema gives NULL for that field only.  Spark's reader stops after the first value
    and can return the leading fields of truncated text.  So the text is read as the first of two elements: the second, a
    digest of the text, only comes next if the first was read to its end and nothing else follows.
    """
    digest = F.crc32(text.cast("binary")).cast("string")
    both = F.concat(F.lit("["), quote_bare_scalars(text), F.lit(f',{{"{_END}":"'), digest, F.lit('"}]'))
    read = F.from_json(both, T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())])), _STRICT)
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    # Named once, so that the text is also read once.
    return F.transform(F.array(F.struct(read.alias("read"), digest.alias("digest"), is_object.alias("is_object"))), lambda x: F.when(
        x["is_object"] & (F.size(x["read"]) == 2) & (F.get(x["read"], F.lit(1))[_END] == x["digest"]),
        F.get(x["read"], F.lit(0)).dropFields(_END)))[0]


def _reads_whole(text: Column, before: str, after: str) -> Column:
    """True if the text fits between two pieces of JSON, so that the field behind it can be read."""
    wrapped = F.concat(F.lit(before), text, F.lit(after + ',"end":"1"}'))
    return F.coalesce(F.from_json(wrapped, "end string", _STRICT)["end"] == "1", F.lit(False))


def json_kind(text: Column) -> Column:
    """'object', 'array', 'scalar', 'null' or NULL when the text is not strict JSON.

    Spark's reader stops after the first value, so the text is read inside a larger object whose last field
    shows that nothing was left over.  Several values with commas between them fit into an object only if they
    are named and into an array only if they are not; one value fits into both.
    """
    strict = _reads_whole(text, '{"value":', "") & _reads_whole(text, '{"values":[', "]")
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return F.when(strict, F.when(first == "{", "object").when(first == "[", "array").when(first == "n", "null")
                  .when(first != "", "scalar"))
