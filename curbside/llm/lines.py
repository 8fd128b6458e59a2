"""Remove lines that many documents share, such as menus and notices, from all but one of them.

The hashes of all lines seen so far are kept in runs, each a table sorted by hash and dealt into the same buckets. Documents
come in batches, those with the largest ids first:

1. the hashes of a batch's lines are merged with one run after the other, and those found there fall out (an anti join);
2. what is left is new. It becomes a run of its own, with the largest document that holds each line;
3. ``FAN_IN`` runs of one level are merged into a run of the next, so a batch meets few runs, and each hash is rewritten only
   once per level. Buckets meet each other without a shuffle; only a batch's own hashes move.

After the last batch the runs name the document that keeps each line. All other places of a line are repeats. Where they are
enough, the documents that hold them lose the line.

Defined results: a line counts once for a document however often it stands there, and rows with one id are one document; a null
text is an empty line; a document without an id keeps all its lines, and they don't count for others; an empty table stays so.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension
from curbside.llm.columns import free_name
from curbside.session import run_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 8
FAN_IN = 3

CUT = "struct<n_lines: bigint, n_dropped: bigint, kept: string>"
CUT_TYPE = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept", pa.string())])


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a line without outer white space and capitals (ASCII only), None for a short one."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Levelled runs of line hashes with the document that keeps each line, stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _stored(self, run: DataFrame) -> DataFrame:
        """A run as a table of sorted buckets. Its files stay when the catalog forgets its name."""
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def add(self, lines: DataFrame) -> None:
        """Take in the (line, doc) rows of a batch whose documents all come after those of later batches."""
        new = lines.groupBy("line").agg(F.max("doc").alias("doc"))
        for run in self.runs:
            new = new.join(run.select("line").hint("merge"), "line", "left_anti")
        run = self._stored(new)
        for level in self.levels:
            level.append(run)
            if len(level) < self.fan_in:
                return
            run = self._stored(reduce(DataFrame.union, level).repartition(self.buckets, "line"))  # no two runs share a line
            level.clear()
        self.levels.append([run])

    def repeats(self, lines: DataFrame) -> DataFrame:
        """The (line, doc) rows apart from those of the document that keeps the line."""
        # By line and document: a line of very many documents then meets the runs in many tasks.
        for run in self.runs:
            lines = lines.join(run, ["line", "doc"], "left_anti")
        return lines


def hashed_lines(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(line, doc) once for every document and line long enough."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for id, text in zip(*batch.columns):
                own = {line_hash(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                ids += [id.as_py()] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(ids, pa.int64())], names=["line", "doc"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    return rows.where("doc IS NOT NULL AND text IS NOT NULL").mapInArrow(hashes, "line binary, doc bigint")


def repeated_lines(documents: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS,
                   min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """(doc, lines): the hashes of the lines that each document loses."""
    spark = documents.sparkSession
    folder = run_dir(spark, "lines")
    shares = [i / batches for i in range(1, batches)] or [1.0]
    cuts = sorted(set(documents.agg(F.percentile_approx(F.col(id_col).cast("bigint"), shares, 1000)).first()[0] or ()))
    batch = reduce(lambda n, cut: n + (F.col("doc") > cut).cast("int"), cuts, F.lit(0))
    hashed_lines(documents, id_col, text_col, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("line binary, doc bigint, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(len(cuts), -1, -1):
        runs.add(lines.where(F.col("batch") == number))
    runs.repeats(lines.select("line", "doc").distinct()).write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")
    shared = repeats.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents - 1).select("line")
    return join_dimension(repeats, shared, "line", "inner").groupBy("doc").agg(F.collect_list("line").alias("lines"))


def without_lines(text: str | None, gone: set[bytes], min_chars: int) -> dict:
    lines = (text or "").encode().split(b"\n")
    kept = [line for line in lines if line_hash(line, min_chars) not in gone] if gone else lines
    return {"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept": b"\n".join(kept).decode()}


def remove_shared_lines(documents: DataFrame, into: str, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, **options) -> DataFrame:
    """The documents with a struct column ``into``: n_lines, n_dropped and the text that is kept."""
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([without_lines(t.as_py(), set(g.as_py() or ()), min_chars) for t, g in zip(texts, gone)], CUT_TYPE)

    key, gone = free_name(documents, "line_doc"), free_name(documents, "lines_gone")
    lost = repeated_lines(documents, id_col, text_col, min_chars, **options).select(F.col("doc").alias(key), F.col("lines").alias(gone))
    return documents.join(lost, F.col(id_col) == F.col(key), "left").withColumn(into, cut(F.col(text_col), F.col(gone))).drop(key, gone)


def lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the hash of what remains."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_lines(documents, "cut").select(
        "doc_id", "cut.n_lines", "cut.n_dropped", F.sha2("cut.kept", 256).alias("kept_sha256"))
