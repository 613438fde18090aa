"""The current orders must be the same however their changes arrive, and no writer may undo another."""

from __future__ import annotations

import random

import pytest

from parcelstar.streaming import changes, merge
from parcelstar.streaming.versions import Versions

EMPTY = (None,) * 3


def _change(order, version, status="created", day="2018-01-05"):
    """A made-up change of an order."""
    return (order, "k", status, f"{day} 10:00:00", *EMPTY, f"{day} 00:00:00", version)


def _frame(spark, rows):
    return spark.createDataFrame(rows, changes.ORDER_SCHEMA)


def _current(spark, path):
    rows = changes.read_current_orders(spark, path).collect()
    assert len({r["order_id"] for r in rows}) == len(rows)
    return {r["order_id"]: (r["version"], r["order_status"]) for r in rows}


def test_late_older_and_repeated_changes_do_not_count(spark, tmp_path):
    path = str(tmp_path / "orders")
    changes.merge_order_changes(spark, path, _frame(spark, [_change("a", 2, "Delivered "), _change("b", 1)]))
    changes.merge_order_changes(spark, path, _frame(spark, [_change("a", 1), _change("b", 1), _change("c", 1), _change(None, 9)]))
    assert _current(spark, path) == {"a": (2, "Delivered "), "b": (1, "created"), "c": (1, "created")}
    # A purchase time that was corrected moves the order to another month.
    changes.merge_order_changes(spark, path, _frame(spark, [_change("b", 3, "shipped", "2018-03-01")]))
    changes.merge_order_changes(spark, path, _frame(spark, [_change("b", 2, "approved")]))
    assert _current(spark, path)["b"] == (3, "shipped")


def test_any_order_of_arrival_and_restarts_give_the_same_table(spark, tmp_path):
    every = [_change(f"o{i}", v, f"s{v}", f"2018-0{i % 3 + 1}-01") for i in range(12) for v in (1, 2, 3)]
    for seed in (1, 2):
        rng = random.Random(seed)
        arriving = every + rng.choices(every, k=15)
        rng.shuffle(arriving)
        base = tmp_path / str(seed)
        seen: dict[str, int] = {}
        for n in range(3):
            part = arriving[n::3]
            _frame(spark, part).coalesce(1).write.mode("append").parquet(str(base / "in"))
            stream = spark.readStream.schema(changes.ORDER_SCHEMA).parquet(str(base / "in"))
            query = changes.start_order_changes_stream(
                spark, stream, str(base / "orders"), str(base / "checkpoint"), {"availableNow": True}
            )
            query.awaitTermination()
            for order, *_, version in part:
                seen[order] = max(version, seen.get(order, 0))
            assert {o: v for o, (v, _) in _current(spark, str(base / "orders")).items()} == seen
        assert set(seen.values()) == {3}


def test_a_writer_that_comes_second_starts_over(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "orders")
    changes.merge_order_changes(spark, path, _frame(spark, [_change("a", 1)]))
    add = Versions.add

    def after_another(self, number, folders):
        monkeypatch.setattr(Versions, "add", add)
        changes.merge_order_changes(spark, path, _frame(spark, [_change("b", 1)]))
        return self.add(number, folders)

    monkeypatch.setattr(Versions, "add", after_another)
    changes.merge_order_changes(spark, path, _frame(spark, [_change("c", 1)]))
    assert set(_current(spark, path)) == {"a", "b", "c"}
    assert Versions(spark, path).latest()[0] == 3
    assert len(Versions(spark, path).names("data")) == 3


def test_a_version_is_added_once(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "table"))
    assert versions.latest() == (0, {})
    assert versions.add(1, {"x": "first"}) and not versions.add(1, {"x": "second"})
    assert versions.latest() == (1, {"x": "first"})
    assert versions.names("versions") == ["00000001.json"]


def test_a_stopped_merge_of_changes_leaves_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "orders")
    changes.merge_order_changes(spark, path, _frame(spark, [_change("a", 1)]))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merge.Versions, "add", stop)
        with pytest.raises(RuntimeError):
            changes.merge_order_changes(spark, path, _frame(spark, [_change("a", 2)]))
    assert _current(spark, path) == {"a": (1, "created")}
