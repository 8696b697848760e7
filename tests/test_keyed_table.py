"""Tables that change in place: the same rows for any batches, and only the touched parts are rewritten."""

import random

from rillet.operators import keyed_table
from rillet.sources import ingest
from tests.conftest import data_dir


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    store, schema = str(tmp_path / "t"), "item_id long, title string"
    titles = lambda rows: spark.createDataFrame(rows, schema)
    keyed_table.merge(store, 3, titles([(k, "old") for k in range(200)]), ["item_id"], ingest.upsert_titles, 8)
    before = keyed_table.part_paths(spark, store)
    keyed_table.merge(store, 5, titles([(7, "new")]), ["item_id"], ingest.upsert_titles, 8)
    keyed_table.merge(store, 5, titles([(8, "again")]), ["item_id"], ingest.upsert_titles, 8)  # committed already
    keyed_table.merge(store, 6, titles([]), ["item_id"], ingest.upsert_titles, 8)
    after = keyed_table.part_paths(spark, store)
    assert len(before) == len(after) == 8 and sum(before[k] != after[k] for k in before) == 1
    assert {r.item_id: r.title for r in keyed_table.read(spark, store, schema).collect()} == dict.fromkeys(range(200), "old") | {7: "new"}
    assert keyed_table.latest_version(spark, store) == 6


def plain_current(lines: list[str]) -> dict:
    def number(text, point=False):
        text = text.strip(" ")
        whole, _, rest = text.partition(".") if point else (text, "", "")
        good = whole.isascii() and whole.isdigit() and (rest.isascii() and rest.isdigit() or not rest and not text.endswith("."))
        return (float(text) if point else int(text)) if good and (point or len(text) <= 18) else None

    found = {}
    for line in lines:
        parts = line.split("::" if "::" in line else "\t") + [""] * 4
        user, item, rating, time = number(parts[0]), number(parts[1]), number(parts[2], True), number(parts[3])
        if None not in (user, item, rating):
            found[user, item] = max(found.get((user, item), (-2, 0.0)), (-1 if time is None else time, rating))
    return found


def test_current_ratings_whatever_the_files_and_runs(spark, tmp_path):
    values = [r.value for r in spark.read.parquet(f"{data_dir('odd')}/rating_lines.parquet").collect()]
    values += ["1::2::3::9", "1::2::5::9", "1\t2\t1", "1::2::4::8\r1::3::2::1", "x::1::1::1"]
    lines = [part for v in values for part in v.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    want = plain_current(lines)
    rng = random.Random(2)
    for case, n_files in enumerate((5, 1)):
        files, out = tmp_path / f"files-{case}", str(tmp_path / f"out-{case}")
        files.mkdir()
        rng.shuffle(values)
        for k in range(n_files):
            text = "\n".join(values[k::n_files]) + "\n"
            (files / f"{k}.txt").write_bytes(text.encode())
            if k == 2:
                (files / "again.txt").write_bytes(text.encode())
            if k in (1, n_files - 1):
                found = ingest.current_ratings_from_files(spark, str(files), out, parts=4)
        rows = found.collect()
        assert len(rows) == len(want)
        assert {(r.user_id, r.item_id): (-1 if r.epoch_s is None else r.epoch_s, r.rating) for r in rows} == want
