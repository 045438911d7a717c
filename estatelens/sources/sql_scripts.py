"""Loading tables from SQL scripts of INSERT statements, in many tasks.

A script is one text file, or a folder of files that are read in the order of their names. Whether a line
lies inside quotes depends on everything before it, so the script is read twice. First every file split is
read both ways, as if it began inside quotes and outside, which gives one small row per split; from these
follows how each split really begins. Then every split is cut at its closing brackets and semicolons, and
the pieces that run over a split's end are put together. The rest is a table of numbered pieces, in which
each list of values belongs to the latest INSERT before it.

Comments run from `--` to the line's end. Only INSERT ... VALUES statements of plain values are loaded;
others, also those in the body of a trigger, load nothing. Values between quotes are text as it stands,
with doubled quotes for single ones. NULL and columns that a statement leaves out are null, but for the
column defaults and for ids: a missing id counts on from the highest of its table so far.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.ordering import latest_in_group, running_largest, running_total
from estatelens.session import work_dir
from estatelens.sources.schemas import SCHEMAS
from estatelens.sources.sinks import materialize
from estatelens.sources.tables import table_path, with_defaults

SPECIAL = re.compile(r"'|--|[);]")
# A quoted text, in which quotes are doubled, or a bare value.
VALUE = r"'[^']*+(?:''[^']*+)*+'|[^\s,'][^,']*+"
INSERT = r"(?is)\A\s*INSERT\s+INTO\s+([^\s(]+)\s*(VALUES\s*)?\((.*)\z"
VALUES = r"(?is)\A[\s,]*(?:VALUES\s*)?\((.*)\z"
TRIGGER = r"(?is)\A\s*CREATE\s+(?:\w+\s+)?TRIGGER\s.*"
SPLIT_ROW = "file string, block bigint, quoted boolean, ends_quoted boolean, pieces bigint, closed_by string"
PIECE_ROW = "piece bigint, split int, text string, closed_by string, begins boolean, whole boolean"


class Cutter:
    """Cuts lines at closing brackets and semicolons outside quotes, and drops comments."""

    def __init__(self, quoted: bool):
        self.quoted, self.parts = quoted, []

    def feed(self, line: str) -> Iterator[tuple[str, str]]:
        at = 0
        while True:
            if self.quoted:
                end = line.find("'", at) + 1
                if not end:
                    break
                self.parts.append(line[at:end])
                at, self.quoted = end, False
                continue
            found = SPECIAL.search(line, at)
            if not found:
                break
            self.parts.append(line[at : found.start()])
            at = found.end()
            if found[0] == "--":
                at = len(line)
                break
            if found[0] == "'":
                self.parts.append("'")
                self.quoted = True
            else:
                yield "".join(self.parts), found[0]
                self.parts = []
        self.parts.append(line[at:] + "\n")


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int] | None, str]]:
    """Every line with its split, then (None, '') for the end."""
    for batch in batches:
        for file, block, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield (file, block), line
    yield None, ""


def record_batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each split ends, and how many pieces it closes, for both ways in which it may begin."""
    rows, split, cutters, counts, last = [], None, [], [0, 0], [None, None]
    for key, line in by_split(batches):
        if key != split:
            if split:
                rows += [(*split, bool(i), c.quoted, counts[i], last[i]) for i, c in enumerate(cutters)]
            split, cutters, counts, last = key, [Cutter(False), Cutter(True)], [0, 0], [None, None]
        for i, cutter in enumerate(cutters):
            for _, last[i] in cutter.feed(line):
                counts[i] += 1
            # Only the count matters here, so the open piece's text is not kept.
            cutter.parts.clear()
    yield record_batch(rows, ["file", "block", "quoted", "ends_quoted", "pieces", "closed_by"],
                       [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.string()])


def piece_batches(begins: dict[tuple[str, int], tuple[int, bool, int, str]]):
    """Numbered pieces; `begins` has each split's number, quoting, first piece and the mark before it."""
    names = ["piece", "split", "text", "closed_by", "begins", "whole"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, split, cutter = [], 0, None, Cutter(False)
        number = piece = 0
        before, whole = ";", False
        for key, line in by_split(batches):
            if key != split:
                if split:
                    rows.append((piece, number, "".join(cutter.parts), None, before == ";", False))
                split = key
                if key:
                    number, quoted, piece, before = begins[key]
                    cutter, whole = Cutter(quoted), False
            for text, mark in cutter.feed(line) if key else ():
                rows.append((piece, number, text, mark, before == ";", whole))
                piece, before, whole, size = piece + 1, mark, True, size + len(text)
            if size > 1 << 22:
                yield record_batch(rows, names, kinds)
                rows, size = [], 0
        yield record_batch(rows, names, kinds)

    return run


def script_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The script cut at closing brackets and semicolons: (piece, text, closed_by, begins).

    `piece` numbers them in script order; `begins` marks the first piece of a statement.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    # Two rows per file split, of which Spark's driver keeps a list anyway.
    ends = {(r.file, r.block, r.quoted): r for r in lines.mapInArrow(split_ends, SPLIT_ROW).collect()}
    begins, quoted, piece, before = {}, False, 0, ";"
    for number, (file, block) in enumerate(sorted({key[:2] for key in ends})):
        begins[file, block] = number, quoted, piece, before
        end = ends[file, block, quoted]
        quoted, piece, before = end.ends_quoted, piece + end.pieces, end.closed_by or before
    if quoted:
        raise ValueError("the script ends inside quotes")
    pieces = materialize(lines.mapInArrow(piece_batches(begins), PIECE_ROW))
    joined = pieces.where("not whole").groupBy("piece").agg(
        F.sort_array(F.collect_list(F.struct("split", "text", "closed_by", "begins"))).alias("_parts")
    ).select("piece", F.array_join("_parts.text", "").alias("text"),
             F.element_at("_parts.closed_by", -1).alias("closed_by"), F.col("_parts")[0]["begins"].alias("begins"))
    return pieces.where("whole").select(joined.columns).unionByName(joined)


def outside_triggers(pieces: DataFrame) -> DataFrame:
    """Pieces that are not part of a trigger, which ends with a statement that is only END."""
    marks = pieces.where("begins").select("piece", F.col("text").rlike(TRIGGER).alias("opens"),
                                          F.upper(F.trim(F.regexp_replace("text", r"\s+", " "))).alias("word"))
    # As many rows as the schema has triggers.
    condition, start = F.lit(True), None
    for mark in marks.where("opens or word = 'END'").orderBy("piece").select("piece", "opens").collect():
        if mark.opens and start is None:
            start = mark.piece
        elif not mark.opens and start is not None:
            condition, start = condition & ~F.col("piece").between(start, mark.piece), None
    return pieces.where(condition)


def plain_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(name), r'["`\[\]\s]', ""))


def inserted_rows(pieces: DataFrame, names: dict[str, str]) -> DataFrame:
    """(piece, table, columns, values) per inserted row; `columns` is null if the statement names none."""
    inserts = F.regexp_like("text", F.lit(INSERT))
    listed = F.regexp_extract("text", INSERT, 2) == ""
    own = F.create_map(*[F.lit(x) for pair in names.items() for x in (pair[0].lower(), pair[1])]) if names else None

    def known(name: Column) -> Column:
        return plain_name(name) if own is None else F.coalesce(F.try_element_at(own, plain_name(name)), plain_name(name))

    head = F.when(F.col("begins"), F.when(inserts, F.struct(
        known(F.regexp_extract("text", INSERT, 1)).alias("table"),
        F.when(listed, F.transform(F.split(F.regexp_extract("text", INSERT, 3), ","), known)).alias("columns"),
    )).otherwise(F.struct(F.lit(None).cast("string").alias("table"), F.lit(None).cast("array<string>").alias("columns"))))
    placed = latest_in_group(pieces.select("*", F.lit(0).alias("_script"), head.alias("_head")),
                             "_script", ["piece"], "_head", "_insert")
    row = F.when(~F.col("begins"), F.regexp_extract("text", VALUES, 1)).otherwise(F.regexp_extract("text", INSERT, 3))
    is_row = F.when(F.col("begins"), inserts & ~listed).otherwise(F.regexp_like("text", F.lit(VALUES)))
    quoted = lambda v: F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit("''"), F.lit("'"))
    values = F.transform(F.regexp_extract_all(row, F.lit(VALUE), F.lit(0)), lambda v: F.when(
        v.startswith("'"), quoted(v)).when(F.upper(F.rtrim(v)) != "NULL", F.regexp_replace(v, r"\s+\z", "")))
    return placed.where((F.col("closed_by") == ")") & F.col("_insert.table").isNotNull() & is_row).select(
        "piece", "_insert.*", values.alias("values"))


def with_ids(rows: DataFrame, column: str) -> DataFrame:
    """Rows without an id count on from the highest id before them."""
    if rows.where(F.col(column).isNull()).isEmpty():
        return rows
    order = [F.col("piece").asc()]
    counted = running_total(rows.withColumn("_new", F.col(column).isNull().cast("long")), order, "_new", "_given")
    # Ids less the ids given so far: what an id raises the count by.
    raised = running_largest(counted.withColumn("_raise", F.col(column) - F.col("_given")), order, "_raise", "_base")
    given = F.greatest(F.coalesce("_base", F.lit(0)), F.lit(0)) + F.col("_given") + 1
    return raised.withColumn(column, F.coalesce(F.col(column), given))


def read_script(spark: SparkSession, path: str, tables: tuple[str, ...],
                names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The named tables from an SQL script, under their fixed types.

    `names` gives this library's name for tables and columns that the script calls otherwise. A value that
    doesn't fit its column's type is an error, as is a row with more or fewer values than columns.
    """
    rows = materialize(inserted_rows(outside_triggers(script_pieces(spark, path)), names or {}))
    loaded = {}
    for table in tables:
        schema = SCHEMAS[table]
        every = F.array(*[F.lit(c) for c in schema.fieldNames()])
        given = rows.where(F.col("table") == table).select("piece", F.map_from_arrays(
            F.coalesce("columns", every), "values").alias("_row"))
        typed = given.select("piece", *[F.try_element_at("_row", F.lit(f.name)).cast(f.dataType).alias(f.name) for f in schema])
        if table != "listing_features":
            typed = with_ids(typed, schema.fieldNames()[0])
        loaded[table] = with_defaults(table, typed.select(schema.fieldNames()))
    return loaded


MARKET_TABLES = ("agents", "feature_categories", "features", "listings", "listing_features")


def import_script(spark: SparkSession, path: str, target_dir: str | None = None,
                  tables: tuple[str, ...] = MARKET_TABLES, names: dict[str, str] | None = None) -> str:
    """Load tables from an SQL script, write them under their fixed types, and return their folder."""
    target = target_dir or work_dir(spark, "imported_script")
    for table, rows in read_script(spark, path, tables, names).items():
        rows.write.parquet(table_path(target, table))
    return target
