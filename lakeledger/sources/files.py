"""Customer export files: each file is one top-level JSON array of customer records, of any size.

Spark cuts a text file into byte ranges only at a separator, and a JSON array may be a single line.  So files are read with
``}`` as separator, and their blocks are told apart by where they start.  A brace can also stand inside a string, so no
block knows by itself how it begins.  Three steps find out:

1. every block counts its quotes and brackets, both as if it began outside of a string and as if inside;
2. running sums over these counts, one row for each block, give the state at the beginning of every block;
3. with that, each block is cut at the commas between elements.  An element that reaches over several blocks is put
   together from its pieces.

Elements keep their exact source text, so key order and the spelling of numbers are preserved for the bronze layer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.storage import store

_ESCAPED = re.compile(rb"\\.", re.DOTALL)
_BLANK = " \t\n\r"
_STEP = np.zeros(256, np.int8)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1


class BrokenExportError(ValueError):
    """A file is not one complete JSON array."""


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, bytes, pd.Series | None]]:
    """Text of each block, in portions: (file and start of the block, text, its first row if the block is new)."""
    current = None
    for frame in frames:
        for block, rows in frame.groupby(["path", "block"], sort=False):
            begins = block != current
            # The reader drops the separator; it is put back before every row but the first of the file.
            text = "}".join(rows["value"]).encode("utf-8", "surrogatepass")
            yield block, text if begins and block[1] == 0 else b"}" + text, rows.iloc[0] if begins else None
            current = block


def _structure(text: bytes, in_string: bool) -> tuple[np.ndarray, np.ndarray]:
    """(bytes with escaped characters blanked out, whether each is outside of strings)."""
    codes = np.frombuffer(_ESCAPED.sub(b"  ", text) if b"\\" in text else text, np.uint8)
    return codes, np.logical_xor.accumulate(codes == ord('"')) == in_string


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Quotes modulo 2 and depth gained by every block: outside of strings if it begins there, and anywhere."""
    found: dict[tuple, list[int]] = {}
    for block, text, _ in _texts(frames):
        odd, outside, anywhere = found.get(block, (0, 0, 0))
        codes, free = _structure(text, bool(odd))
        steps = _STEP[codes]
        found[block] = [odd ^ int(np.count_nonzero(codes == ord('"')) & 1), outside + int(steps[free].sum()), anywhere + int(steps.sum())]
    yield pd.DataFrame([(*block, *sums) for block, sums in found.items()], columns=["path", "block", "odd", "outside", "anywhere"])


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def _element(path: str, begin: str, end: str, text: str) -> str | None:
    """The element between two marks, None where none belongs: before and after the array, and in an empty one."""
    text = text.strip(_BLANK)
    if not text and (begin, end) in (("", "["), ("[", "]"), ("]", "")):
        return None
    try:
        if begin in ("", "]"):
            raise ValueError("text outside of the array")
        json.loads(text, parse_constant=_refuse)
    except ValueError as error:
        raise BrokenExportError(f"{path} is not one complete JSON array: {error}") from None
    return text


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elements of every block between marks: the array's brackets and the commas between elements.

    What stands before the first mark of a block and after its last one is passed on as it is, with an empty ``begin`` or
    ``end``; the other end is in another block.
    """
    rest: list[bytes] = []  # of the element that is being read
    block, place, begin, in_string, depth = None, 0, "", False, 0

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame([(*block, *row) for row in rows], columns=["path", "block", "place", "begin", "end", "data"])

    def last() -> tuple:
        return place, begin, "", b"".join(rest).decode("utf-8", "surrogatepass")

    for this, text, first in _texts(frames):
        if first is not None:
            if block:
                yield frame([last()])
            if pd.isna(first["depth"]):
                raise RuntimeError(f"{this[0]} was cut into other blocks than before, as the cluster has changed: read it again")
            block, place, begin, rest = this, 0, "", []
            in_string, depth = bool(first["in_string"]), int(first["depth"])
        codes, free = _structure(text, in_string)
        steps = _STEP[codes] * free
        depths = np.cumsum(steps, dtype=np.int32) + depth
        inner, outer = (codes == ord(",")) & free | (codes == ord("[")) & (steps == 1), (codes == ord("]")) & (steps == -1)
        found, done = [], 0
        for at in np.flatnonzero((depths == 1) & inner | (depths == 0) & outer).tolist():
            rest.append(text[done:at])
            end, data = chr(text[at]), b"".join(rest).decode("utf-8", "surrogatepass")
            if not begin or (data := _element(this[0], begin, end, data)) is not None:
                found.append((place, begin, end, data))
            place, begin, rest, done = place + 1, end, [], at + 1
        rest.append(text[done:])
        in_string, depth = not free[-1], int(depths[-1])
        yield frame(found)
    if block:
        yield frame([last()])


def _judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elements put together from the pieces of several blocks."""
    for frame in frames:
        frame["data"] = [_element(*row) for row in zip(frame["path"], frame["begin"], frame["end"], frame["data"], strict=True)]
        yield frame.loc[frame["data"].notna(), ["path", "record_pos", "data"]]


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of each file, a single one or all of a folder: (file_name, record_pos, data).

    ``file_name`` is the full path, ``record_pos`` the 0-based position in the array and ``data`` the element's source
    text.  A file that is not one complete JSON array makes the read fail.  Many tasks share a large file; each holds a few
    megabytes of it, or one element if that is larger.
    """
    blocks = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    counts = store(blocks.mapInPandas(_count, "path string, block long, odd int, outside long, anywhere long"))
    if counts.select("path").distinct().count() < len(blocks.inputFiles()):
        raise BrokenExportError(f"{path} has an empty file")
    odd = counts.withColumn("in_string", F.coalesce(F.sum("odd").over(earlier) % 2 == 1, F.lit(False)))
    gained = odd.withColumn("gained", F.when(F.col("in_string"), F.col("anywhere") - F.col("outside")).otherwise(F.col("outside")))
    states = gained.select("path", "block", "in_string", F.coalesce(F.sum("gained").over(earlier), F.lit(0)).alias("depth"))
    unclosed = gained.groupBy("path").agg(F.sum("gained").alias("depth"), F.sum("odd").alias("odd")).where("depth != 0 or odd % 2 != 0").first()
    if unclosed:
        raise BrokenExportError(f"{unclosed['path']} is not one complete JSON array: brackets or quotes do not match")

    # The states are a few numbers for each block of many megabytes.
    pieces = store(blocks.join(F.broadcast(states), ["path", "block"], "left").mapInPandas(
        _cut, "path string, block long, place long, begin string, end string, data string"))
    marks = pieces.groupBy("path", "block").agg(F.max("place").alias("marks"))
    offsets = marks.select("path", "block", (F.coalesce(F.sum("marks").over(earlier), F.lit(0)) - 1).alias("offset"))
    numbered = pieces.join(F.broadcast(offsets), ["path", "block"]).withColumn("record_pos", F.col("place") + F.col("offset"))
    whole = (F.col("begin") != "") & (F.col("end") != "")
    parted = numbered.where(~whole).groupBy("path", "record_pos").agg(
        F.max("begin").alias("begin"), F.max("end").alias("end"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "data")))["data"], "").alias("data"))
    joined = parted.mapInPandas(_judge, "path string, record_pos long, data string")
    return numbered.where(whole).select("path", "record_pos", "data").unionAll(joined).withColumnRenamed("path", "file_name")


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Typed read of export files holding one top-level JSON array each: one row per object element.

    For parsing with a fixed schema (every leaf text keeps malformed values);
    :func:`read_json_array_files` keeps the exact source text instead.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
