"""Round trips through the raw feed formats and the derived-table writers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from curbside.operators import geo
from curbside.sources import tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="curbside-sources-")


def test_sessions_csv_round_trip_with_twelve_hour_times(spark, odd_dir):
    stays = tables.read_stays(spark, odd_dir).select(*tables.STAY_COLUMNS)
    path = f"{_scratch()}/sessions"
    tables.write_sessions_csv(stays, path)
    first = spark.read.text(path).where(F.col("value").rlike(r" (AM|PM),")).first()
    assert first is not None
    assert _rows(tables.read_sessions_csv(spark, path)) == _rows(stays)


def test_shapes_rules_and_holidays_csv_round_trip(spark, odd_dir):
    base = _scratch()
    for name, reader in [(tables.SHAPES, tables.read_shapes_csv),
                         (tables.RULES, tables.read_rules_csv),
                         (tables.HOLIDAYS, tables.read_holidays_csv)]:
        df = tables.read_table(spark, odd_dir, name)
        if name == tables.HOLIDAYS:
            # A NULL in a one-column CSV is a blank line, which readers skip.
            df = df.where(F.col("holiday").isNotNull())
        tables.export_csv(df, f"{base}/{name}")
        assert _rows(reader(spark, f"{base}/{name}")) == _rows(df)


def test_csv_reader_turns_bad_values_into_nulls(spark):
    path = f"{_scratch()}/holidays.csv"
    with open(path, "w") as out:
        # made-up holiday file with one malformed date
        out.write("holiday\n2020-01-01\nnot a date\n2020-12-25\n")
    got = [r.holiday for r in tables.read_holidays_csv(spark, path).collect()]
    assert len(got) == 3 and got[1] is None and str(got[0]) == "2020-01-01"


def test_bay_table_from_csv_gets_centroids(spark, sf_small):
    shapes = tables.read_shapes(spark, sf_small)
    path = f"{_scratch()}/bays"
    tables.export_csv(shapes, path)
    from_csv = geo.bay_centroids(tables.read_shapes_csv(spark, path))
    assert _rows(from_csv) == _rows(geo.bay_centroids(shapes))


def test_embeddings_graph_and_export_round_trip(spark, sf_small):
    base = _scratch()
    vectors = tables.read_vectors(spark, sf_small)
    tables.write_embeddings(vectors, f"{base}/vectors")
    assert _rows(tables.read_embeddings(spark, f"{base}/vectors")) == _rows(vectors)
    nodes = spark.createDataFrame([(0, "BayId", "1"), (1, "StreetId", "9")],
                                  "node_index bigint, node_type string, node_name string")
    edges = spark.createDataFrame([(0, 1)], "src bigint, dst bigint")
    tables.write_graph(nodes, edges, f"{base}/graph")
    back_nodes, back_edges = tables.read_graph(spark, f"{base}/graph")
    assert _rows(back_nodes) == _rows(nodes) and _rows(back_edges) == _rows(edges)
    tables.export_csv(nodes, f"{base}/export")
    tables.export_csv(nodes, f"{base}/export")
    # Written twice: the second write replaces the first. Every part file has a header.
    import glob
    parts = [p for p in glob.glob(f"{base}/export/part-*") if open(p).read()]
    assert all(open(p).readline().startswith("node_index,") for p in parts)
    data = [line for p in parts for line in open(p).read().splitlines()[1:]]
    assert sorted(data) == ["0,BayId,1", "1,StreetId,9"]


def test_register_views_for_ad_hoc_sql(spark, sf_tiny):
    tables.register_table_folder(spark, sf_tiny)
    n = spark.sql("SELECT COUNT(*) AS n FROM parking_stays WHERE bay_id = :bay",
                  args={"bay": 7734}).first().n
    assert n == tables.read_stays(spark, sf_tiny).where("bay_id = 7734").count()
