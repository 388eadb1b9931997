"""Writing legacy text parameter files: header pairs, enumerations, one struct.

One file per group (for example one configuration summary), written by the
executor that holds the group; the job returns a manifest of the files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsops.sinks.store import write_file

# Field types of the summary fibre table as declared in the written files.
FIBERMAP_FIELDS = [
    ("positionerId", "int"), ("fiberType", "FIBERTYPE"), ("fiberId", "int"),
    ("spectrographId", "int"), ("assigned", "int"), ("on_target", "int"), ("ra", "double"),
    ("dec", "double"), ("firstcarton", "char"), ("program", "char"), ("category", "char"),
    ("mag", "float[5]"), ("gaia_g_mag", "float"), ("bp_mag", "float"), ("rp_mag", "float"),
]
# Field types of the plug maps of plates.
PLUGMAP_FIELDS = [
    ("plateId", "int"), ("designid", "int"), ("holeType", "char"), ("objType", "char"), ("spectrographId", "int"),
    ("fiberId", "int"), ("ra", "double"), ("dec", "double"), ("mag", "float[5]"),
]
FIBERTYPE_ENUM = ["BOSS", "APOGEE", "METROLOGY", "NONE"]
MANIFEST_SCHEMA = "path string, n_rows long"


def quote(value) -> str:
    text = "" if value is None else str(value)
    if text == "" or any(c in text for c in " \t\"{}#"):
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return text


def _value(v, kind: str) -> str:
    if kind.endswith("]"):
        items = [] if v is None else list(v)
        return "{ " + " ".join(repr(float(x)) for x in items) + " }"
    if kind in ("float", "double"):
        return "nan" if v is None else repr(float(v))
    if kind == "int":
        return str(int(v)) if v is not None else "-999"
    return quote(v)


def render(header: dict, struct: str, fields: Sequence[tuple[str, str]], rows: pd.DataFrame,
           enums: dict[str, list[str]] | None = None) -> str:
    """The text of one parameter file."""
    out = [f"# {struct} file written from the archive tables", ""]
    for k, v in sorted((header or {}).items()):
        out.append(f"{k} {quote(v)}")
    out.append("")
    for name, labels in (enums or {}).items():
        out.append("typedef enum {")
        out.append(",\n".join(f"  {lab}" for lab in labels))
        out.append(f"}} {name};")
        out.append("")
    out.append("typedef struct {")
    for name, kind in fields:
        base, _, dims = kind.partition("[")
        ctype = "char" if base == "char" else base
        size = f"[{dims}" if dims else ("[64]" if base == "char" else "")
        out.append(f"  {ctype} {name}{size};")
    out.append(f"}} {struct};")
    out.append("")
    for row in rows.itertuples(index=False):
        d = row._asdict()
        out.append(struct + " " + " ".join(_value(d[n], k) for n, k in fields))
    return "\n".join(out) + "\n"


def export_groups(df: DataFrame, keys: Sequence[str], out_dir: str, file_name,
                  struct: str, fields: Sequence[tuple[str, str]], header_col: str | None = None,
                  enums: dict[str, list[str]] | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Write one file per ``keys`` group under ``out_dir``; return the manifest.

    ``file_name`` maps a group's key values (a dict) to a relative path.
    """
    cols = list(dict.fromkeys([*keys, *(n for n, _ in fields), *order, *([header_col] if header_col else [])]))

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {k: pdf[k].iloc[0] for k in keys}
        rel = file_name(key)
        path = os.path.join(out_dir, rel)
        rows = pdf.sort_values(list(order)) if order else pdf
        header = rows[header_col].iloc[0] if header_col else {}
        header = dict(header) if header is not None else {}
        text = render(header, struct, fields, rows, enums)
        write_file(path, text.encode())
        return pd.DataFrame({"path": [path], "n_rows": [len(rows)]})

    return df.select(*cols).groupBy(*keys).applyInPandas(write, MANIFEST_SCHEMA)


def summary_file_name(key: dict) -> str:
    """``<obs>/summary_files/<NNN>XXX/<NNNN>XX/confSummary<flavour>-<id>.par``."""
    cid = int(key["configuration_id"])
    return (f"{key['obs']}/summary_files/{cid // 1000:03d}XXX/{cid // 100:04d}XX/"
            f"confSummary{key['flavour']}-{cid}.par")


def export_summaries(fibers: DataFrame, headers: DataFrame, out_dir: str) -> DataFrame:
    """One parameter file per configuration summary with header, enum and fibre table."""
    rows = fibers.join(headers.select("configuration_id", "flavour", "header"),
                       ["configuration_id", "flavour"], "left")
    return export_groups(rows, ["obs", "configuration_id", "flavour"], out_dir,
                         summary_file_name, "FIBERMAP", FIBERMAP_FIELDS, header_col="header",
                         enums={"FIBERTYPE": FIBERTYPE_ENUM}, order=["positionerId", "fiberType"])


def export_plug_maps(holes: DataFrame, out_dir: str) -> DataFrame:
    """One parameter file per plug map, its holes in order."""
    return export_groups(holes, ["plugid"], out_dir, lambda key: f"{key['plugid']}.par", "PLUGMAPOBJ",
                         PLUGMAP_FIELDS, order=["row_no"])


def with_file_key(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("configuration_id") / 1000))
