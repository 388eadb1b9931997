"""Reading legacy text parameter files (header pairs and struct rows).

A file holds ``#`` comments, ``key value`` header pairs, ``typedef enum`` and
``typedef struct`` declarations, and one line per struct row that starts
with the struct's name.  Files are read whole (``wholetext``) so each file is
parsed by one task; rows come back with the file path and row number.
Values stay text here; :func:`typed_rows` casts them to a caller's schema.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRUCT = re.compile(r"typedef\s+struct\s*\{(.*?)\}\s*(\w+)\s*;", re.S)
_ENUM = re.compile(r"typedef\s+enum\s*\{.*?\}\s*\w+\s*;", re.S)
_FIELD = re.compile(r"(\w+)\s+(\w+)\s*(\[[^\]]*\])?\s*;")


# A quoted value, a comment, or a bare word.
_TOKEN = re.compile(r'"((?:[^"\\]|\\.)*)"|(#.*)|([^\s"#][^\s#]*)')


def _tokens(line: str) -> list[str]:
    """The values of a line; in quotes, a backslash protects a quote or another backslash."""
    return [re.sub(r'\\(["\\])', r"\1", m[1]) if m[1] is not None else m[3]
            for m in _TOKEN.finditer(line) if m[2] is None]


def _strip_declarations(text: str) -> str:
    return _ENUM.sub("", _STRUCT.sub("", text))


def parse_header(text: str) -> dict[str, str]:
    """The key-value pairs of a file; quoted values keep inner spaces."""
    structs = {m.group(2) for m in _STRUCT.finditer(text)}
    pairs: dict[str, str] = {}
    for line in _strip_declarations(text).splitlines():
        s = line.strip()
        if not s or s.startswith("#"):
            continue
        toks = _tokens(s)
        if not toks or toks[0] in structs:
            continue
        pairs[toks[0]] = " ".join(toks[1:])
    return pairs


class BrokenFile(ValueError):
    """A parameter file that ends early or doesn't hold what it declares."""


def parse_struct(text: str, struct: str) -> tuple[list[str], list[list[str]]]:
    """Field names and the rows (as lists of text values, arrays joined by spaces).

    Raises :class:`BrokenFile` if a row hasn't as many values as there are fields.
    """
    names: list[str] = []
    for m in _STRUCT.finditer(text):
        if m.group(2) == struct:
            names = [f.group(2) for f in _FIELD.finditer(m.group(1))]
    rows = []
    for line in _strip_declarations(text).splitlines():
        toks = _tokens(line)
        if toks[:1] != [struct]:
            continue
        values, i = [], 1
        while i < len(toks):
            if toks[i] == "{":
                if "}" not in toks[i:]:
                    raise BrokenFile(f"row {len(rows)} of {struct} has an open brace")
                j = toks.index("}", i)
                values.append(" ".join(toks[i + 1:j]))
                i = j + 1
            else:
                values.append(toks[i])
                i += 1
        if len(values) != len(names):
            raise BrokenFile(f"row {len(rows)} of {struct} has {len(values)} values for {len(names)} fields")
        rows.append(values)
    return names, rows


def _empty_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Files without content: Spark lists them but never reads them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(path)
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string")
    return listed.join(files.select(F.input_file_name().alias("path")), "path", "left_anti")


def _read_whole(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
            .select(F.input_file_name().alias("path"), F.col("value").alias("text")))


def scan_files(spark: SparkSession, path: str, struct: str | None = None, glob: str = "*.par") -> DataFrame:
    """Everything in the files: (path, row_no, fields map<string,string>, error).

    A file's header is its row -1; the rows of ``struct`` count from 0.  A file
    that can't be read, or doesn't declare ``struct``, gives one row with the
    ``error`` and nothing else, so it doesn't stop the others.
    """
    def parse(text: str) -> list[dict]:
        header = parse_header(text)
        names, rows = parse_struct(text, struct) if struct else ([], [])
        if struct and not names:
            raise BrokenFile(f"no table {struct}")
        return [header, *(dict(zip(names, values)) for values in rows)]

    def run(batches):
        for pdf in batches:
            for name, text in zip(pdf["path"], pdf["text"]):
                try:
                    found, error = parse(text), None
                except BrokenFile as exc:
                    found, error = [None], str(exc)
                yield pd.DataFrame({"path": name, "row_no": range(-1, len(found) - 1), "fields": found, "error": error})

    schema = "path string, row_no int, fields map<string,string>, error string"
    files = _read_whole(spark, path, glob).mapInPandas(run, schema)
    if not struct:
        return files
    return files.unionByName(_empty_files(spark, path, glob).select(
        "path", F.lit(-1).alias("row_no"), F.lit(None).cast("map<string,string>").alias("fields"), F.lit("empty file").alias("error")))


def headers_of(files: DataFrame) -> DataFrame:
    return files.where("row_no = -1 and error is null").select("path", F.col("fields").alias("header"))


def rows_of(files: DataFrame) -> DataFrame:
    return files.where("row_no >= 0").select("path", "row_no", "fields")


def rejects_of(files: DataFrame) -> DataFrame:
    """Path and reason of each file that couldn't be read."""
    return files.where("error is not null").select("path", F.col("error").alias("reason"))


def scan_headers(spark: SparkSession, path: str, glob: str = "*.par") -> DataFrame:
    """One row per file: (path, header map<string,string>)."""
    return headers_of(scan_files(spark, path, glob=glob))


def scan_rows(spark: SparkSession, path: str, struct: str, glob: str = "*.par") -> DataFrame:
    """One row per struct row: (path, row_no, fields map<string,string>); broken files give none."""
    return rows_of(scan_files(spark, path, struct, glob))


_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType()}


def row_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """Column types of fields declared as (name, kind), such as ``float[5]``; other kinds are text."""
    def kind_of(kind: str) -> T.DataType:
        base, _, size = kind.partition("[")
        return T.ArrayType(_TYPES[base]) if size and base in _TYPES else _TYPES.get(base, T.StringType())

    return T.StructType([T.StructField(name, kind_of(kind)) for name, kind in fields])


def typed_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast struct rows to ``schema``; absent fields are NULL, arrays split on spaces."""
    cols = [F.col("path"), F.col("row_no")]
    for field in schema.fields:
        text = F.try_element_at(F.col("fields"), F.lit(field.name))
        if isinstance(field.dataType, T.ArrayType):
            value = F.transform(F.split(text, " "), lambda x: x.try_cast(field.dataType.elementType))
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return rows.select(*cols)
