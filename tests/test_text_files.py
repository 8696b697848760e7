"""Raw text layouts round-trip exactly into the tables the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillet.plans import ratings as rating_plans
from rillet.sources import tables, text_files
from tests.compare import same_rows
from tests.conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _render(df, columns, sep: str, path: str) -> None:
    """Write rows as delimited text lines (one file, in the given order) with Spark."""
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(text.alias("value")).coalesce(1).write.text(path)


def test_ratings_people_readings_purchases_round_trip(spark, tmp_path):
    src = data_dir("odd")
    r = tables.read_ratings(spark, src)
    _render(r, r.columns, "\t", str(tmp_path / "u.data"))
    assert same_rows(_rows(text_files.read_ratings_text(spark, str(tmp_path / "u.data"))), _rows(r))[0]
    _render(r, r.columns, "::", str(tmp_path / "ratings.dat"))
    got = text_files.read_ratings_text(spark, str(tmp_path / "ratings.dat"), "::")
    assert same_rows(_rows(got), _rows(r))[0]

    p = tables.read_people(spark, src).where(F.col("name").isNull() | ~F.col("name").contains(","))
    _render(p, p.columns, ",", str(tmp_path / "people.csv"))
    got = text_files.read_people_text(spark, str(tmp_path / "people.csv"))
    want = p.select("id", F.coalesce("name", F.lit("")).alias("name"), "age", "num_friends")
    assert same_rows(_rows(got), _rows(want))[0]

    w = tables.read_readings(spark, src)
    _render(w.withColumn("extra", F.lit("E,7")), w.columns + ["extra"], ",", str(tmp_path / "1800.csv"))
    got = text_files.read_readings_text(spark, str(tmp_path / "1800.csv"))
    assert same_rows(_rows(got), _rows(w))[0]

    b = tables.read_purchases(spark, src)
    _render(b, b.columns, ",", str(tmp_path / "orders.csv"))
    got = text_files.read_purchases_text(spark, str(tmp_path / "orders.csv"))
    assert got.schema["amount"].dataType.simpleString() == "decimal(18,2)"
    assert same_rows(_rows(got), _rows(b))[0]


def test_adjacency_round_trip(spark, tmp_path):
    adj = tables.read_adjacency(spark, data_dir("odd"))
    line = F.concat_ws(" ", F.col("id").cast("string"),
                       F.array_join(F.transform("neighbors", lambda x: x.cast("string")), " "))
    adj.select(line.alias("value")).coalesce(1).write.text(str(tmp_path / "graph.txt"))
    got = text_files.read_adjacency_text(spark, str(tmp_path / "graph.txt"))
    assert same_rows(_rows(got), _rows(adj))[0]


def test_numbered_lines_and_raw_catalogue_bytes(spark, tmp_path):
    src = data_dir("odd")
    cat = tables.read_catalog_lines(spark, src).orderBy("line_no")
    # Raw bytes, including invalid UTF-8 and carriage returns, written one line each.
    path = tmp_path / "movies.dat"
    data = [r.raw for r in cat.collect()]
    path.write_bytes(b"\n".join(data) + b"\n")
    got = text_files.read_catalog_text(spark, str(path), str(tmp_path / "num"))
    want = [(i + 1, bytes(b)) for i, b in enumerate(data)]
    assert sorted((r.line_no, bytes(r.raw)) for r in got.collect()) == want

    folder = tmp_path / "tables"
    os.makedirs(folder)
    got.write.parquet(str(folder / "catalog_lines.parquet"))
    tables.read_ratings(spark, src).write.parquet(str(folder / "ratings.parquet"))
    from_text = rating_plans.item_popularity_titled_job(spark, str(folder))
    from_parquet = rating_plans.item_popularity_titled_job(spark, src)
    assert _rows(from_text) == _rows(from_parquet)


def test_points_and_book_lines_keep_positions(spark, tmp_path):
    pts = tables.read_points(spark, data_dir("odd")).orderBy("line_no")
    rows = pts.collect()
    (tmp_path / "regression.txt").write_text("".join(f"{r.label!r},{r.x!r}\n" for r in rows))
    got = text_files.read_points_text(spark, str(tmp_path / "regression.txt"), str(tmp_path / "n"))
    assert [(r.label, r.x) for r in got.orderBy("line_no").collect()] == [(r.label, r.x) for r in rows]
    assert [r.line_no for r in got.orderBy("line_no").collect()] == list(range(1, len(rows) + 1))


def test_name_and_book_lines_from_text(spark, tmp_path):
    from rillet.plans import text as text_plans
    from rillet.sources.parsing import vertex_names

    src = data_dir("odd")
    names = tables.read_name_lines(spark, src).orderBy("line_no").collect()
    (tmp_path / "names.txt").write_text("".join(r.value + "\n" for r in names))
    got = text_files.read_name_lines_text(spark, str(tmp_path / "names.txt"), str(tmp_path / "n1"))
    want = vertex_names(tables.read_name_lines(spark, src))
    assert same_rows(_rows(vertex_names(got)), _rows(want))[0]

    book = tables.read_book_lines(spark, src).orderBy("line_no").collect()
    (tmp_path / "book.txt").write_bytes("".join(r.value + "\n" for r in book).encode("utf-8"))
    lines = text_files.read_book_text(spark, str(tmp_path / "book.txt"), str(tmp_path / "n2"))
    assert [r.value for r in lines.orderBy("line_no").collect()] == [r.value for r in book]
    got_counts = _rows(text_plans.word_counts(lines))
    assert same_rows(got_counts, _rows(text_plans.word_counts(tables.read_book_lines(spark, src))))[0]
