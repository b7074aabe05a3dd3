"""JSON field access with type checks, on Spark's VARIANT type.

``try_parse_json`` turns a body into a VARIANT once; fields are then read with
``try_variant_get`` and their JSON type inspected with ``schema_of_variant``,
all as built-in expressions (no Python per row).  Text that is not valid JSON
(or repeats a key) parses to null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(c: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null when it is not one valid JSON document.

    The parser stops after the first complete value.  So the text is parsed inside
    an array and inside an object, and what follows it there must be found too:
    text after the document breaks one of the two."""
    body = F.col(c) if isinstance(c, str) else c
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit(',"e":0}')))
    whole = (F.try_variant_get(listed, "$[1]", "int") == 0) & (F.try_variant_get(named, "$.e", "int") == 0)
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


# A JSON number outside strings, with all that stands before it since the last one.
NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


@dataclass(frozen=True)
class Value:
    """A JSON value read twice: ``typed`` knows its type, and in ``written`` every
    number is a string, so that ``1.50`` or ``2e3`` keep their text."""
    typed: Column
    written: Column

    def get(self, name: str) -> "Value":
        return Value(field(self.typed, f"$.{name}"), field(self.written, f"$.{name}"))

    def items(self, name: str) -> Column:
        """The array at ``name``, as an array of structs to be read with ``Value.of``."""
        both = [F.try_variant_get(v, f"$.{name}", "array<variant>") for v in (self.typed, self.written)]
        return F.transform(F.arrays_zip(*both), lambda pair: F.struct(pair["0"].alias("typed"), pair["1"].alias("written")))

    def packed(self) -> Column:
        return F.struct(self.typed.alias("typed"), self.written.alias("written"))

    @staticmethod
    def of(packed: Column) -> "Value":
        return Value(packed["typed"], packed["written"])

    @property
    def text(self) -> Column:
        """Strings unquoted, numbers as written, other values as JSON; null for absent or JSON null."""
        return F.when(is_number(self.typed), text(self.written)).otherwise(text(self.typed))

    @property
    def is_integer(self) -> Column:
        """A JSON number written without fraction or exponent."""
        return is_number(self.typed) & F.coalesce(text(self.written).rlike(r"^-?[0-9]+\z"), F.lit(False))


def document() -> Value:
    """The document of a row that ``with_documents`` has read."""
    return Value(F.col("_typed"), F.col("_written"))


def with_documents(df: DataFrame, column: str) -> DataFrame:
    """Read the JSON document in a text column, for ``document()``; it is null
    when the text is not one valid JSON document.

    The parser stops after the first complete value.  So the text is parsed inside
    an array and inside an object, and what follows it there must be found too:
    text after the document breaks one of the two.  Each parse happens once, in a
    projection of its own, however many fields are read later."""
    named = F.concat(F.lit('{"v":'), column, F.lit(',"e":0}'))
    parsed = df.select("*", F.try_parse_json(F.concat(F.lit("["), column, F.lit(",0]"))).alias("_listed"),
                       F.try_parse_json(F.regexp_replace(named, NUMBER, '$1"$2"')).alias("_named"))
    whole = (F.try_variant_get("_listed", "$[1]", "int") == 0) & (F.try_variant_get("_named", "$.e", "string") == "0")
    # Spark copies a projected expression into every filter and field that uses it,
    # and would parse again for each.  It does not reach through this one-row array.
    once = F.struct(F.when(whole, field(F.col("_listed"), "$[0]")).alias("_typed"),
                    F.when(whole, field(F.col("_named"), "$.v")).alias("_written"))
    return parsed.select(*df.columns, F.inline(F.array(once)))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` ($-rooted); null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT as Spark names it (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for JSON null,
    ``OBJECT<...>``, ``ARRAY<...>``); null when the value is absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("BOOLEAN"), F.lit(False))


def is_absent_or_null(v: Column) -> Column:
    """True when the field is missing or JSON null."""
    return v.isNull() | F.coalesce(json_type(v) == F.lit("VOID"), F.lit(False))


def text(v: Column) -> Column:
    """The value as text: strings unquoted, other values as JSON; null for
    absent or JSON null."""
    return F.try_variant_get(v, "$", "string")


def as_type(v: Column, spark_type: str) -> Column:
    """The value cast to ``spark_type``; null when absent or not castable."""
    return F.try_variant_get(v, "$", spark_type)
