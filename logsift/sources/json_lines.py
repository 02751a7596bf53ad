"""Parsing landed JSON-lines log records into the typed log schema.

A landed line is one physical line of a log file. Parsing rules:

* a line that is empty or only white space yields no record;
* fields are taken by JSON key; a missing key, a JSON null or a value of the
  wrong type makes only that field null; extra keys are dropped;
* a line that is not one JSON object (truncated text, text after the object, two
  objects, single-quoted strings, an array, a bare string) yields a record whose
  twelve fields are all null;
* ``timestamp`` is ISO-8601 text (``Z``, a numeric offset, or none meaning UTC;
  0 to 6 fraction digits; ``T`` or a space); anything else becomes null;
* ``warn_detail`` keeps the JSON text of its value, so an array stays an array
  text and a plain string stays that string.

Text fields are parsed as variants, which remember the JSON type. No Python
touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.columns import parse_instant
from logsift.schema import LOG_FIELDS, RAW_JSON_SCHEMA

_PARSED = "_record"
_BAD = "_unparsed"

# The raw text of these two is kept: timestamps are parsed later, and warn_detail may hold any JSON.
_RAW_TEXT = ("timestamp", "warn_detail")
_TEXT_FIELDS = [f.name for f in RAW_JSON_SCHEMA.fields if f.dataType == T.StringType() and f.name not in _RAW_TEXT]
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD, "allowSingleQuotes": "false"}

WARN_PHRASES = T.ArrayType(T.StringType())

# A JSON array whose elements are all strings (possibly none). Each string is
# quote, then non-quote non-backslash characters or escape pairs, then quote, so
# matching takes linear time. Possessive quantifiers (*+, ++, ?+) keep the matcher
# from recursing once per character, which would exhaust the stack on long phrases.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
STRING_ARRAY = rf"^\s*+\[\s*+(?:{_JSON_STRING}\s*+(?:,\s*+{_JSON_STRING}\s*+)*+)?+\]\s*+$"


def is_blank(line: str | Column = "line") -> Column:
    """True for an empty line or one of white space only (\\r included)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def _record(line: Column, phrases: bool) -> Column:
    variants = [*_TEXT_FIELDS, "warn_detail"] if phrases else _TEXT_FIELDS
    fields = [T.StructField(f.name, T.VariantType() if f.name in variants else f.dataType) for f in RAW_JSON_SCHEMA.fields]
    return F.from_json(line, T.StructType([*fields, T.StructField(_BAD, T.StringType())]), _OPTIONS)


def _phrases(value: Column) -> Column:
    """The elements of a JSON array of strings; null for any other value."""
    found = F.try_variant_get(value, "$", "array<string>")
    strings = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(found, lambda x: x.isNotNull())
    return F.when(strings, found)


def parsed_fields(record: Column, phrases: bool = False) -> list[Column]:
    """The twelve typed log fields from a parsed record struct."""
    out = []
    for name in LOG_FIELDS:
        value = record.getField(name)
        if name == "timestamp":
            value = parse_instant(value)
        elif name in _TEXT_FIELDS:
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        elif name == "warn_detail" and phrases:
            value = _phrases(value)
        out.append(value.alias(name))
    return out


def _is_single(line: Column) -> Column:
    """True when the line holds one JSON value and nothing else.

    In brackets, such a line is an array of one element. Text that closes the array and
    opens another, as in ``{..}],[{..}``, would pass too, but not with a second element
    behind it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    closes = line.contains("]") & line.contains("[")
    return alone & (~closes | (F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2))


def is_json_object(line: Column, record: Column) -> Column:
    """True when the line is one JSON object and nothing else.

    Only lines that the typed parse rejected are parsed again to see whether they are
    objects at all.
    """
    is_object = record.getField(_BAD).isNull() | F.from_json(line, "map<string,string>", _OPTIONS).isNotNull()
    return F.coalesce(_is_single(line) & is_object, F.lit(False))


def parse_lines(
    lines: DataFrame,
    keep: list[str] | None = None,
    *,
    well_formed: bool = False,
    phrases: bool = False,
    blank: bool = False,
) -> DataFrame:
    """Parse the ``line`` column of ``lines`` into the twelve log fields.

    ``keep`` names input columns carried through in front (``file_name``,
    ``line_no``). With ``well_formed`` a boolean column says whether each line
    was a JSON object. With ``phrases`` warn_detail is the list of phrases, null
    unless its JSON value is an array of strings. Every line gives one row, blank
    ones only with ``blank``; they are then like any line that is no object.
    """
    keep = keep or []
    staged = (lines if blank else lines.where(~is_blank("line"))).select(
        *keep, F.col("line").alias("__line"), _record(F.col("line"), phrases).alias(_PARSED)
    )
    checked = staged.select(*keep, _PARSED, is_json_object(F.col("__line"), F.col(_PARSED)).alias("__object"))
    record = F.when(F.col("__object"), F.col(_PARSED))
    cols = [F.col(k) for k in keep]
    if well_formed:
        cols.append(F.col("__object").alias("well_formed"))
    return checked.select(*cols, *parsed_fields(record, phrases))


def field_types(line: Column) -> Column:
    """The keys of a JSON object line with the JSON types of their values; null for any other line."""

    def field(entry: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(entry["value"]), F.lit("VOID"))
        name = F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
        for variant, json in (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null")):
            name = name.when(kind == variant, json)
        return F.struct(entry["key"].alias("field"), name.otherwise("number").alias("json_type"))

    found = F.from_json(line, "map<string,variant>", _OPTIONS)
    # Of a key that stands twice, the first value counts.
    entries = F.filter(F.map_entries(found), lambda entry, i: F.array_position(F.map_keys(found), entry["key"]) == i + 1)
    return F.when(_is_single(line), F.transform(entries, field))


def parse_warn_detail(text: str | Column = "warn_detail") -> Column:
    """warn_detail JSON text as a list of phrases with escapes decoded.

    A JSON array of strings gives its elements in order (``[]`` gives an empty
    list); anything else (a plain string, a number, null) gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(STRING_ARRAY), F.from_json(c, WARN_PHRASES))


def read_json_logs(spark: SparkSession, path: str, *, path_glob: str | None = None) -> DataFrame:
    """Read JSON-lines log files under ``path`` into the typed log schema.

    Files are read as text so the blank-line and timestamp rules above apply
    exactly; the source file of every record is kept in ``file_name``. An
    unreadable or vanished file fails the job rather than being skipped.
    """
    reader = (
        spark.read.option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    text = reader.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return parse_lines(text, keep=["file_name"])
