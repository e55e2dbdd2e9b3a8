"""The streaming cart fold: same result for any split and after restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shelfwise.plans.streams import cart_state_stream, checkout_stream
from shelfwise.sources.batches import BatchTables
from shelfwise.streaming.carts import CartLogStream
from shelfwise.tables import CART_EVENTS, read_table
from tests.cart_replay import replay


def split_log(source: str, parts: int) -> str:
    """Write the log as ``parts`` files in table order, oldest first."""
    folder = tempfile.mkdtemp(prefix="shelfwise-log-")
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return folder


def not_late(rows, lateness=timedelta(days=5)):
    kept, top = [], None
    for r in rows:
        if top is not None and r["ts"] < top - lateness:
            continue
        kept.append(r)
        top = r["ts"] if top is None else max(top, r["ts"])
    return kept


def late_count(rows, lateness=timedelta(days=5)):
    return len(rows) - len(not_late(rows, lateness))


@pytest.fixture(scope="module")
def log(spark, sf_dir):
    path = os.path.join(sf_dir, "cart_events.parquet")
    rows = [r.asDict() for r in read_table(spark, sf_dir, "cart_events").collect()]
    products = read_table(spark, sf_dir, "products")
    ids = {r.product_id for r in products.select("product_id").collect()}
    return path, rows, products, ids


def _carts(df):
    return {(r.user_id, r.product_id): (r.quantity, r.position) for r in df.collect()}


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_carts_equal_batch_fold(spark, log, parts):
    path, rows, products, ids = log
    folder = split_log(path, parts)
    stream = CartLogStream(spark, folder, tempfile.mkdtemp(prefix="shelfwise-out-"), products=products)
    stream.run_available()
    kept = not_late(rows)
    carts, orders = replay(kept, products=ids, as_of=max(r["ts"] for r in rows))
    assert _carts(stream.current_carts()) == carts
    assert sorted(tuple(r) for r in stream.orders().collect()) == sorted(orders)
    assert stream.dropped_late() == late_count(rows)


def test_restart_gives_same_result(spark, log):
    path, rows, products, ids = log
    folder = split_log(path, 5)
    out = tempfile.mkdtemp(prefix="shelfwise-out-")
    first = CartLogStream(spark, folder, out, products=products)
    first.run_available(stop_after_batches=2)
    assert first.last_meta() is not None and first.last_meta()["batch_id"] == 1
    resumed = CartLogStream(spark, folder, out, products=products)
    resumed.run_available()
    kept = not_late(rows)
    carts, orders = replay(kept, products=ids, as_of=max(r["ts"] for r in rows))
    assert _carts(resumed.current_carts()) == carts
    got = [tuple(r) for r in resumed.orders().collect()]
    assert len(got) == len(set(got))
    assert sorted(got) == sorted(orders)


def test_stream_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    path = os.path.join(odd, "cart_events.parquet")
    rows = [r.asDict() for r in read_table(spark, odd, "cart_events").collect()]
    products = read_table(spark, odd, "products")
    ids = {r.product_id for r in products.select("product_id").collect()}
    stream = CartLogStream(spark, split_log(path, 3), tempfile.mkdtemp(prefix="shelfwise-out-"), products=products)
    stream.run_available()
    kept = not_late(rows)
    carts, orders = replay(kept, products=ids, as_of=max(r["ts"] for r in rows))
    assert _carts(stream.current_carts()) == carts
    assert sorted(tuple(r) for r in stream.orders().collect()) == sorted(orders)


def test_finished_input_appends_every_order(spark, log):
    path, rows, products, ids = log
    stream = CartLogStream(spark, split_log(path, 3), tempfile.mkdtemp(prefix="shelfwise-out-"), products=products)
    stream.run_available()
    _, orders = replay(not_late(rows), products=ids, as_of=max(r["ts"] for r in rows))
    assert stream.committed_orders().count() < len(orders)
    carts = _carts(stream.current_carts())
    stream.finish()
    stream.finish()
    assert sorted(tuple(r) for r in stream.committed_orders().collect()) == sorted(orders)
    assert _carts(stream.current_carts()) == carts
    with pytest.raises(ValueError, match="finished"):
        stream.run_available()


def test_failed_batch_is_done_again(spark, log, monkeypatch):
    path, rows, products, ids = log
    folder, out = split_log(path, 2), tempfile.mkdtemp(prefix="shelfwise-out-")

    def fail(*args, **facts):
        raise OSError("storage is full")

    with monkeypatch.context() as broken:
        broken.setattr(BatchTables, "commit", fail)
        with pytest.raises(Exception, match="storage is full"):
            CartLogStream(spark, folder, out, products=products).run_available()
    stream = CartLogStream(spark, folder, out, products=products)
    stream.run_available()
    stream.finish()
    _, orders = replay(not_late(rows), products=ids, as_of=max(r["ts"] for r in rows))
    assert sorted(tuple(r) for r in stream.committed_orders().collect()) == sorted(orders)


def test_log_stored_as_a_folder_of_files(spark, log, tmp_path):
    """File names give the table order, whatever the files' modification times."""
    path, rows, products, ids = log
    folder = split_log(path, 4)
    for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):
        os.utime(os.path.join(folder, name), (2_000_000 + i, 2_000_000 + i))
    os.symlink(folder, tmp_path / "cart_events.parquet")
    carts, _ = replay(not_late(rows), products=ids, as_of=max(r["ts"] for r in rows))
    assert carts and _carts(cart_state_stream(spark, str(tmp_path))) == carts


def test_log_stored_as_one_file(spark, log, sf_dir):
    path, rows, products, ids = log
    assert os.path.isfile(path)
    carts, orders = replay(not_late(rows), products=ids, as_of=max(r["ts"] for r in rows))
    assert carts and _carts(cart_state_stream(spark, sf_dir)) == carts
    assert orders and sorted(tuple(r) for r in checkout_stream(spark, sf_dir).collect()) == sorted(orders)


def test_log_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "cart_events.parquet").mkdir()
    with pytest.raises(FileNotFoundError):
        cart_state_stream(spark, str(tmp_path))


def test_expired_carts_leave_the_state(spark, tmp_path):
    # Made-up log: user 1 leaves a cart behind, user 2 returns a month later.
    day = lambda d: datetime(2024, 1, 1) + timedelta(days=d)
    rows = [(1, day(0), 1, "add", 5), (2, day(20), 2, "add", 6), (3, day(31), 2, "add", 7)]
    spark.createDataFrame(rows, CART_EVENTS).coalesce(1).write.parquet(str(tmp_path / "log"))
    stream = CartLogStream(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    stream.run_available()
    stored, pending = stream._state(stream.last_meta())
    assert [r.user_id for r in stored.collect()] == [2]
    assert [r.event_id for r in pending.collect()] == [3]
    assert _carts(stream.current_carts()) == {(2, 7): (1, 0)}
