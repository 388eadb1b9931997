"""Binary-table image files (FITS BINTABLE): the subset the jobs write and read.

Files are 2880-byte blocks of 80-character header cards followed by
big-endian fixed-width rows.  Supported column formats: ``L`` (logical),
``J``/``K`` (32/64-bit integers), ``E``/``D`` (32/64-bit floats), repeat
counts such as ``6E``, and ``nA`` text.  Reading goes through Spark's
``binaryFile`` source, one file per task.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from obsops.sinks.store import arrow_address, write_file

BLOCK = 2880
FRAMES = 200                # frames whose rows share a file
_TFORM = re.compile(r"^\s*(\d*)([LJKEDA])")
_NUMPY = {"L": "S1", "J": ">i4", "K": ">i8", "E": ">f4", "D": ">f8"}
_CARD = re.compile(r"^([A-Z0-9_-]{1,8})\s*=\s*(.*)$")


def _card(key: str, value) -> str:
    if isinstance(value, bool):
        text = "T" if value else "F"
        body = f"{key:<8}= {text:>20}"
    elif isinstance(value, (int, np.integer)):
        body = f"{key:<8}= {int(value):>20}"
    else:
        s = str(value).replace("'", "''")
        body = f"{key:<8}= '{s:<8}'"
    return f"{body:<80}"[:80]


def _pad(data: bytes, fill: bytes) -> bytes:
    extra = (-len(data)) % BLOCK
    return data + fill * extra


def _header(cards: list[str]) -> bytes:
    return _pad(("".join(cards) + f"{'END':<80}").encode("ascii"), b" ")


def tform_of(values: pd.Series) -> str:
    """A column format for a pandas column of scalars or fixed-length arrays."""
    first = next((v for v in values if v is not None), None)
    if isinstance(first, (list, tuple, np.ndarray)):
        n = len(first)
        inner = np.asarray(first)
        code = {np.dtype("i4"): "J", np.dtype("i8"): "K", np.dtype("f4"): "E"}.get(inner.dtype, "D")
        return f"{n}{code}"
    if isinstance(first, (bool, np.bool_)):
        return "L"
    if isinstance(first, (int, np.integer)):
        return "K"
    if isinstance(first, (float, np.floating)):
        return "E" if values.dtype == np.float32 else "D"
    width = max([len(str(v)) for v in values if v is not None] or [1])
    return f"{width}A"


def write_table(path: str, table: pd.DataFrame, names: dict[str, str] | None = None) -> None:
    """Write ``table`` as one binary table; ``names`` renames columns in the file."""
    names = names or {}
    forms = {c: tform_of(table[c]) for c in table.columns}
    fields = []
    for c, form in forms.items():
        n, code = _TFORM.match(form).groups()
        n = int(n or 1)
        if code == "A":
            fields.append((c, f"S{n}"))
        elif n > 1:
            fields.append((c, _NUMPY[code], (n,)))
        else:
            fields.append((c, _NUMPY[code]))
    rows = np.zeros(len(table), dtype=fields)
    for c, form in forms.items():
        col = table[c]
        code = _TFORM.match(form).group(2)
        if code == "A":
            rows[c] = [("" if v is None else str(v)).encode("ascii", "replace") for v in col]
        elif code == "L":
            rows[c] = [b"T" if v else b"F" for v in col]
        elif form[0].isdigit() and not form.endswith("A"):
            n = int(_TFORM.match(form).group(1))
            rows[c] = np.stack([np.asarray(v if v is not None else [np.nan if code in "ED" else 0] * n)
                                for v in col]).astype(rows.dtype[c].base)
        else:
            rows[c] = col.to_numpy(dtype=float if code in "ED" else np.int64, na_value=np.nan
                                   if code in "ED" else 0)
    primary = _header([_card("SIMPLE", True), _card("BITPIX", 8), _card("NAXIS", 0),
                       _card("EXTEND", True)])
    cards = [_card("XTENSION", "BINTABLE"), _card("BITPIX", 8), _card("NAXIS", 2),
             _card("NAXIS1", rows.dtype.itemsize), _card("NAXIS2", len(rows)),
             _card("PCOUNT", 0), _card("GCOUNT", 1), _card("TFIELDS", len(forms))]
    for i, (c, form) in enumerate(forms.items(), start=1):
        cards += [_card(f"TTYPE{i}", names.get(c, c)), _card(f"TFORM{i}", form)]
    data = _pad(rows.tobytes(), b"\0")
    write_file(path, primary + _header(cards) + data)


class BrokenImage(ValueError):
    """An image file that ends early or has an unreadable header."""


def _parse_cards(raw: bytes, start: int) -> tuple[dict, int]:
    cards, pos = {}, start
    while True:
        block = raw[pos:pos + BLOCK]
        if len(block) < BLOCK:
            raise BrokenImage("a header has no end")
        pos += BLOCK
        for i in range(0, BLOCK, 80):
            card = block[i:i + 80].decode("ascii", "replace")
            if card.startswith("END") and card[3:].strip() == "":
                return cards, pos
            m = _CARD.match(card.rstrip())
            if m:
                v = m.group(2).split(" /")[0].strip()
                cards[m.group(1)] = v.strip("'").rstrip() if v.startswith("'") else v


def read_tables(raw: bytes) -> list[pd.DataFrame]:
    """All binary tables of one file as pandas frames (arrays as lists)."""
    out, pos = [], 0
    while pos < len(raw):
        cards, pos = _parse_cards(raw, pos)
        width, nrows = int(cards.get("NAXIS1", 0)), int(cards.get("NAXIS2", 0))
        size = width * nrows if cards.get("XTENSION") == "BINTABLE" else 0
        if cards.get("XTENSION") == "BINTABLE":
            fields, logical = [], set()
            for i in range(1, int(cards["TFIELDS"]) + 1):
                n, code = _TFORM.match(cards[f"TFORM{i}"]).groups()
                n = int(n or 1)
                name = cards[f"TTYPE{i}"]
                if code == "L":
                    logical.add(name)
                if code == "A":
                    fields.append((name, f"S{n}"))
                elif n > 1:
                    fields.append((name, _NUMPY[code], (n,)))
                else:
                    fields.append((name, _NUMPY[code]))
            if pos + size > len(raw):
                raise BrokenImage(f"a table of {nrows} rows ends early")
            rows = np.frombuffer(raw, dtype=fields, count=nrows, offset=pos)
            frame = {}
            for name, *spec in fields:
                col = rows[name]
                if name in logical:
                    frame[name] = col == b"T"
                elif spec[0].startswith("S"):
                    frame[name] = [v.decode("ascii").rstrip("\0 ") for v in col]
                elif col.ndim > 1:
                    frame[name] = [list(v.astype(v.dtype.newbyteorder("="))) for v in col]
                else:
                    frame[name] = col.astype(col.dtype.newbyteorder("="))
            out.append(pd.DataFrame(frame))
        pos += size + ((-size) % BLOCK)
    return out


def _tables_or_reason(raw: bytes) -> tuple[list[pd.DataFrame], str | None]:
    try:
        return read_tables(raw), None
    except (BrokenImage, KeyError, AttributeError) as exc:      # a card is missing or malformed
        return [], str(exc) if isinstance(exc, BrokenImage) else f"unreadable table header: {exc}"


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def scan_tables(spark: SparkSession, path: str, schema: str, glob: str = "*.fits") -> DataFrame:
    """Rows of every binary table in the matching files, with path and row_no.

    ``schema`` is a DDL string for the table columns to return (names as in
    the files); each file is decoded in the task that reads it.  NaN stays NaN.
    Broken files give no rows; :func:`scan_rejects` lists them.
    """
    schema = f"path string, row_no int, {schema}"
    types = to_arrow_schema(T.StructType.fromDDL(schema))

    def column(table: pd.DataFrame, field: pa.Field) -> pa.Array:
        if field.name not in table.columns:
            return pa.nulls(len(table), field.type)
        return pa.array(table[field.name].to_numpy(), from_pandas=False).cast(field.type)

    def run(batches):
        for batch in batches:
            for p, content in zip(batch.column(0), batch.column(1)):
                for table in _tables_or_reason(content.as_py())[0]:
                    table = table.assign(path=p.as_py(), row_no=np.arange(len(table), dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([column(table, f) for f in types], names=types.names)

    return _files(spark, path, glob).select("path", "content").mapInArrow(run, schema)


def scan_rejects(spark: SparkSession, path: str, glob: str = "*.fits") -> DataFrame:
    """(path, reason) of each file whose tables can't be read."""
    reason = F.udf(lambda content: _tables_or_reason(content)[1], "string")
    return (_files(spark, path, glob).select("path", reason("content").alias("reason"))
            .where(F.col("reason").isNotNull()))


def _header_at(file, hdu: int) -> dict[str, str] | None:
    """Cards of one header, read block by block; the data before it are skipped."""
    start = 0
    for k in range(hdu + 1):
        file.seek(start)
        raw = b""
        while True:
            block = file.read(BLOCK)
            if not raw and not block:
                return None
            raw += block
            try:
                cards, end = _parse_cards(raw, 0)
                break
            except BrokenImage:
                if len(block) < BLOCK:
                    return None
        axes = [int(cards.get(f"NAXIS{i + 1}", 0)) for i in range(int(cards.get("NAXIS", 0)))]
        size = abs(int(cards.get("BITPIX", 8))) // 8 * (math.prod(axes) + int(cards.get("PCOUNT", 0))) if axes else 0
        start += end + size + (-size) % BLOCK
    return cards


def scan_headers(spark: SparkSession, path: str, hdu: int = 0, glob: str = "*.fits") -> DataFrame:
    """(path, header map<string,string>) of each file's header number ``hdu``, null if there is none.

    Only the headers are read: Spark lists the files, and tasks read them in
    blocks up to the end of the header.
    """
    def run(batches):
        for pdf in batches:
            headers = []
            for name in pdf["path"]:
                store, inner = fs.FileSystem.from_uri(arrow_address(name))
                with store.open_input_file(inner) as file:
                    headers.append(_header_at(file, hdu))
            yield pd.DataFrame({"path": pdf["path"], "header": headers})

    return _files(spark, path, glob).select("path").mapInPandas(run, "path string, header map<string,string>")


def export_groups(df: DataFrame, keys: list[str], out_dir: str, file_name,
                  names: dict[str, str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One binary-table file per ``keys`` group, written by the task holding it."""
    import os

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {k: pdf[k].iloc[0] for k in keys}
        path = os.path.join(out_dir, file_name(key))
        rows = pdf.sort_values(order).reset_index(drop=True) if order else pdf
        write_table(path, rows, names)
        return pd.DataFrame({"path": [path], "n_rows": [len(rows)]})

    return df.groupBy(*keys).applyInPandas(write, "path string, n_rows long")


def nightly_file_name(key: dict) -> str:
    return f"{key['obs']}/{int(key['night'])}/gcam-{int(key['night'])}.fits"


def frame_block() -> Column:
    """Number of a frame's block in its night: files of whole nights would grow without bound."""
    return F.floor(F.col("indx") / FRAMES).cast("int")


def block_file_name(key: dict) -> str:
    return f"{key['obs']}/{int(key['night'])}/gcam-{int(key['night'])}-{int(key['block']):04d}.fits"


def with_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing floats become NaN in the files."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float("nan"))) for c in columns})
